"""Monthly compaction of the merged clean layer, and report editions kept from sums."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from orderlens.operators.cleaning import clean_orders
from orderlens.plans import catalog, compaction, editions, incremental
from orderlens.sources import storage
from tests.helpers import export_rows, multiset


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up exports of four months: 5, 4, 0 and 3 new lines, with re-sent lines and an incomplete one."""
    sent = [(1, n) for n in range(5)] + [(2, n) for n in range(3, 9)] + [(3, 0), (3, 8)] + [(5, n) for n in range(7, 12)]
    rows = [
        {"exported_at": datetime.datetime(2018, month, 3 + n), "order_item_total": str(n), "order_date_dateorders": f"{1 + n % 3}/5/2017 1:00",
         "order_country": ["Valdoria", "Tarvel", None][n % 3], "sales_per_customer": f"{n}.25"}
        for month, n in sent
    ]
    return export_rows(spark, [*rows, {"sales_per_customer": None, "exported_at": datetime.datetime(2018, 1, 2)}])


def test_compaction_keeps_every_line_once_in_as_few_files_as_the_cap_allows(spark, scratch, raw):
    table = f"{scratch}/layer"
    sizes = compaction.merge_and_compact_by_month(spark, raw, table, rows_per_file=4)
    assert [(s.export_month, s.lines, s.files) for s in sizes] == [(1, 5, 2), (2, 9, 3), (3, 9, 3), (5, 12, 3)]
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(clean_orders(raw))
    assert compaction.compact_clean_layer(spark, table, rows_per_file=4) == []
    assert incremental.remerge_day(spark, raw, table, "2018-02-06") == 0
    # Only the last month's merge is still there for readers that opened the layer before its compaction.
    assert len([name for name in os.listdir(table) if name.startswith("batch=")]) == 2


def test_full_files_are_counted_once(spark, scratch, raw, monkeypatch):
    read, log_size = [], storage.log_size

    def noted(spark, location, schema, parts=None):
        read.extend((parts or storage.log_parts(spark, location)).full)
        return log_size(spark, location, schema, parts)

    monkeypatch.setattr(storage, "log_size", noted)
    compaction.merge_and_compact_by_month(spark, raw, f"{scratch}/layer", rows_per_file=4)
    assert len(read) == len(set(read)) == 3


def test_layer_sizes_match_reference_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM read_parquet('{data_dir}/odd/order_export.parquet')")
    found = catalog.compact_clean_layer_job(spark, f"{data_dir}/odd")
    assert multiset(found) == multiset(con.execute(compaction.LAYER_SIZES_SQL).fetchall())


def test_rows_merged_after_a_compaction_join_the_layer(spark, scratch, raw):
    table, early = f"{scratch}/layer", raw.where("exported_at < '2018-02-08'")
    compaction.merge_and_compact_by_month(spark, early, table, rows_per_file=4)
    assert incremental.merged_through(spark, table) == "2018-02-07"
    incremental.merge_export_by_day(spark, raw, table)
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(clean_orders(raw))


def test_stopped_compaction_is_ignored(spark, scratch, raw):
    table = f"{scratch}/layer"
    incremental.merge_export_by_day(spark, raw, table)
    compaction.compact_clean_layer(spark, table)
    (done,) = storage.compactions(spark, table)
    os.rename(f"{table}/_compacted/{done}/_SUCCESS", f"{table}/_compacted/{done}/_stopped")
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(clean_orders(raw))
    compaction.compact_clean_layer(spark, table)
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(clean_orders(raw))


def test_sums_missing_after_a_stop_are_added_once(spark, scratch, raw):
    root = f"{scratch}/editions"
    incremental.merge_export_by_day(spark, raw, f"{root}/lines")  # stopped before the sums
    editions.publish_editions(spark, raw, root)
    last = editions.read_editions(spark, root).where("edition_month = 5 AND report_name = 'monthly_sales'")
    assert last.agg(F.sum("total_orders")).first()[0] == clean_orders(raw).count()


def test_an_empty_export_leaves_both_empty(spark, scratch, raw):
    none = raw.limit(0)
    assert compaction.merge_and_compact_by_month(spark, none, f"{scratch}/layer") == []
    assert storage.log_size(spark, f"{scratch}/layer", incremental.MERGED_SCHEMA) == (0, 0)
    assert editions.publish_editions(spark, none, f"{scratch}/editions") == []
    assert editions.read_editions(spark, f"{scratch}/editions").count() == 0
