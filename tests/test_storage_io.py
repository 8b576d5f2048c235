"""Stored datasets and CSV reading: round trips, row caps, replacement, empty and missing data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_orders
from orderlens.schema import CLEAN_SCHEMA
from orderlens.sources import storage
from orderlens.sources.export import read_order_csv, read_order_export
from tests.helpers import columns_and_types, export_rows, multiset


def test_clean_layer_round_trip_keeps_types_rows_and_all_null_columns(spark, scratch):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    clean = clean_orders(export_rows(spark, [{}, {"order_date_dateorders": "3/13/2016 2:30"}, {}]))
    clean = clean.withColumn("customer_city", F.lit(None).cast("string"))
    written = storage.write_dataset(clean, f"{scratch}/clean")
    assert written.rows_written == 2
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        back = storage.read_dataset(spark, f"{scratch}/clean", CLEAN_SCHEMA)
        assert columns_and_types(back.schema) == columns_and_types(CLEAN_SCHEMA)
        assert multiset(back) == multiset(clean)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_missing_dataset_names_its_location(spark, scratch):
    with pytest.raises(storage.DatasetNotFoundError, match=f"{scratch}/nothing"):
        storage.read_dataset(spark, f"{scratch}/nothing", CLEAN_SCHEMA)


def test_empty_dataset_reads_as_zero_rows(spark, scratch):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    assert storage.write_dataset(empty, f"{scratch}/empty").rows_written == 0
    back = storage.read_dataset(spark, f"{scratch}/empty", CLEAN_SCHEMA)
    assert back.count() == 0 and back.schema.fieldNames() == CLEAN_SCHEMA.fieldNames()


def test_row_cap_per_file(spark, scratch):
    rows = spark.range(120_001).coalesce(1)
    written = storage.write_dataset(rows, f"{scratch}/capped", rows_per_file=50_000)
    per_file = sorted(r.rows for r in storage.rows_per_file(spark, f"{scratch}/capped/{written.version}").collect())
    assert per_file == [20_001, 50_000, 50_000]
    assert written.rows_written == 120_001


def test_rewrite_replaces_and_partial_copy_is_ignored(spark, scratch):
    location = f"{scratch}/layer"
    storage.write_dataset(spark.range(5), location)
    storage.write_dataset(spark.range(3), location)
    assert storage.read_dataset(spark, location, spark.range(1).schema).count() == 3
    # A write folder without its commit marker is what a stopped write leaves behind.
    partial = f"{location}/v-99999999999999999999-stopped"
    os.makedirs(partial)
    spark.range(100).write.parquet(f"{partial}/data")
    assert storage.read_dataset(spark, location, spark.range(1).schema).count() == 3


def test_read_order_export_checks_fields(spark, scratch):
    path = f"{scratch}/export"
    export_rows(spark, [{}]).drop("shipping_mode").write.parquet(path)
    with pytest.raises(ValueError, match="shipping_mode"):
        read_order_export(spark, path)
    ok = f"{scratch}/export_ok"
    export_rows(spark, [{}]).withColumn("extra", F.lit(1)).write.parquet(ok)
    assert read_order_export(spark, ok).columns[-1] == "extra"


def test_csv_round_trip_with_quotes_commas_and_line_breaks(spark, scratch):
    path = f"{scratch}/csv"
    # Made-up city names carrying the characters a CSV export has to quote.
    cities = ['North, "Old" Gate', "Line\nBreak", "  padded\t", "", None]
    src = export_rows(spark, [{"order_city": c} for c in cities])
    (
        src.select("order_item_id", "order_city", *[c for c in src.columns if c not in ("order_item_id", "order_city", "exported_at")])
        .repartition(2)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    got = sorted((r.order_city for r in read_order_csv(spark, path).collect()), key=str)
    assert got == sorted(['North, "Old" Gate', "Line\nBreak", "  padded\t", None, None], key=str)


def test_csv_missing_header_is_named(spark, scratch):
    path = f"{scratch}/csv_missing"
    export_rows(spark, [{}]).drop("payment_type", "exported_at").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="payment_type"):
        read_order_csv(spark, path)


def test_append_log_ignores_uncommitted_batches_and_prunes_months(spark, scratch):
    location = f"{scratch}/log"
    first = spark.createDataFrame([(1, 2016, 1), (2, 2016, 2)], "v int, order_year int, order_month int")
    storage.append_batch(first, location, tag="a", partition_by=["order_year", "order_month"])
    # A batch folder without its commit marker is what a stopped merge leaves behind.
    spark.createDataFrame([(9, 2016, 1)], "v int, order_year int, order_month int").write.partitionBy(
        "order_year", "order_month"
    ).parquet(f"{location}/batch=v-99999999999999999999-stopped")
    import os as _os

    _os.remove(f"{location}/batch=v-99999999999999999999-stopped/_SUCCESS")
    schema = first.schema
    assert sorted(r.v for r in storage.read_append_log(spark, location, schema).collect()) == [1, 2]
    pruned = storage.read_append_log(spark, location, schema).filter("order_month = 2")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    assert [r.v for r in pruned.collect()] == [2]


def test_json_lines_layer_round_trip(spark, scratch):
    clean = clean_orders(export_rows(spark, [{}, {"order_date_dateorders": "3/13/2016 2:30", "benefit_per_order": None}]))
    storage.write_dataset(clean, f"{scratch}/json", fmt="json")
    back = storage.read_dataset(spark, f"{scratch}/json", CLEAN_SCHEMA, fmt="json")
    assert columns_and_types(back.schema) == columns_and_types(CLEAN_SCHEMA)
    assert multiset(back) == multiset(clean)


def test_csv_with_title_case_headers(spark, scratch):
    from orderlens.schema import EXPORT_TO_CANONICAL, TITLE_CASE_HEADERS

    path = f"{scratch}/title_csv"
    src = export_rows(spark, [{"order_city": 'Gate, "North"'}, {}])
    by_canonical = {dst: src_name for src_name, dst in EXPORT_TO_CANONICAL.items()}
    titled = src.select(*[src[by_canonical[dst]].alias(title) for title, dst in TITLE_CASE_HEADERS.items()])
    titled.write.option("header", True).option("escape", '"').csv(path)
    back = read_order_csv(spark, path, headers=TITLE_CASE_HEADERS)
    assert back.columns == list(TITLE_CASE_HEADERS.values())
    assert sorted(r.order_city for r in back.collect()) == sorted(['Gate, "North"', "Zanre"])


def test_csv_in_latin1_keeps_accents(spark, scratch):
    from orderlens.schema import EXPORT_TO_CANONICAL

    os.makedirs(f"{scratch}/latin1")
    header = ",".join(EXPORT_TO_CANONICAL)
    values = {name: "1" for name in EXPORT_TO_CANONICAL}
    values.update({"order_country": "Östergård", "category_name": "Café Gear", "order_date_dateorders": "1/2/2017 3:04"})
    line = ",".join(values[name] for name in EXPORT_TO_CANONICAL)
    with open(f"{scratch}/latin1/part-0.csv", "wb") as handle:
        handle.write((header + "\n" + line + "\n").encode("latin-1"))
    row = read_order_csv(spark, f"{scratch}/latin1", encoding="ISO-8859-1").first()
    assert (row.order_country, row.category_name) == ("Östergård", "Café Gear")
