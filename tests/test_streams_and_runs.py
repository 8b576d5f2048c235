"""Streaming jobs with stops and restarts, the day-by-day merge, and the restartable nightly chain."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from orderlens.operators.cleaning import clean_orders
from orderlens.plans import incremental, jobs
from orderlens.sources import storage
from orderlens.streaming import orders as streams
from tests.helpers import export_rows, multiset


def _history(spark):
    """Made-up export history: lines exported over several days, with re-sends and a very late line."""
    base = datetime.datetime(2017, 1, 1, 12, 0)
    rows = []
    for day in range(6):
        for line in range(4):
            rows.append(
                {
                    "order_country": ["Valdoria", "Tarvel", None][line % 3],
                    "sales_per_customer": str(10 + day * 4 + line),
                    "order_date_dateorders": f"1/{day + 1}/2017 {line}:00",
                    "exported_at": base + datetime.timedelta(days=day, minutes=line),
                }
            )
    # Re-sends of day-0 lines on later days, padded differently, and one exported 400 days late.
    rows.append(dict(rows[0], exported_at=base + datetime.timedelta(days=3), order_country="Valdoria  "))
    rows.append(dict(rows[1], exported_at=base + datetime.timedelta(days=5)))
    rows.append(dict(rows[2], exported_at=base + datetime.timedelta(days=400)))
    rows.append({"sales_per_customer": "n/a", "exported_at": base + datetime.timedelta(days=2)})
    return export_rows(spark, rows)


def _land(raw, folder):
    raw.withColumn("d", F.to_date("exported_at")).repartition("d").write.partitionBy("d").parquet(folder)


def test_clean_stream_survives_restart_and_equals_batch(spark, scratch):
    raw = _history(spark)
    _land(raw, f"{scratch}/landing")
    table, cp = f"{scratch}/table", f"{scratch}/cp"
    first = streams.start_clean_stream(spark, f"{scratch}/landing", table, cp, max_files_per_trigger=2, available_now=False, processing_time="1 second")
    first.processAllAvailable()
    first.stop()
    # Restart from the saved progress; nothing is lost or repeated.
    again = streams.start_clean_stream(spark, f"{scratch}/landing", table, cp, max_files_per_trigger=1)
    again.awaitTermination()
    got = streams.read_clean_stream_table(spark, table)
    assert multiset(got) == multiset(clean_orders(raw))


def test_day_by_day_merge_equals_full_rebuild_and_is_idempotent(spark, scratch):
    raw = _history(spark)
    table = f"{scratch}/incremental"
    incremental.merge_export_by_day(spark, raw, table, until_day="2017-01-03")
    assert incremental.merged_through(spark, table) == "2017-01-03"
    incremental.merge_export_by_day(spark, raw, table)
    full = clean_orders(raw)
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(full)
    assert incremental.remerge_day(spark, raw, table, "2017-01-04") == 0
    assert multiset(incremental.read_merged_table(spark, table)) == multiset(full)


def test_merge_shuffles_once_and_moves_no_stored_line_whole(spark, scratch):
    raw = _history(spark)
    incremental.merge_rows(spark, raw, f"{scratch}/table", "first")
    again = incremental.fresh_lines(spark, raw, f"{scratch}/table")
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1
    assert "Join" not in plan
    assert again.isEmpty()


def test_merge_tells_lines_apart_by_the_place_of_a_missing_value(spark, scratch):
    when = {"exported_at": datetime.datetime(2018, 8, 1)}
    one = {"customer_city": "Alder", "order_city": None, "order_item_total": "0", **when}
    other = {"customer_city": None, "order_city": "Alder", "order_item_total": "0", **when}
    table = f"{scratch}/table"
    assert incremental.merge_rows(spark, export_rows(spark, [one]), table, "a").rows_written == 1
    assert incremental.merge_rows(spark, export_rows(spark, [one, other]), table, "b").rows_written == 1
    assert incremental.merge_rows(spark, export_rows(spark, [dict(one, order_item_total="-0")]), table, "c").rows_written == 0


def test_merge_stores_a_negative_zero_as_zero(spark, scratch):
    raw = export_rows(spark, [{"benefit_per_order": "-0"}])
    incremental.merge_rows(spark, raw, f"{scratch}/table", "a")
    stored = incremental.read_merged_table(spark, f"{scratch}/table").select(F.col("benefit_per_order").cast("string"))
    assert [r[0] for r in stored.collect()] == ["0.0"]


def test_replay_reports_the_additions_of_each_day(spark, scratch):
    raw = _history(spark)
    at_once = incremental.merge_export_by_day(spark, raw, f"{scratch}/at_once")
    days = [r.day for r in at_once]
    singly = [x for day in days for x in incremental.merge_export_by_day(spark, raw, f"{scratch}/singly", until_day=day)]
    assert at_once == singly
    assert multiset(incremental.read_merged_table(spark, f"{scratch}/at_once")) == multiset(clean_orders(raw))


def test_rows_exported_later_on_a_merged_day_are_merged(spark, scratch):
    raw = _history(spark)
    noon = raw.exported_at < "2017-01-03 12:00:00"
    incremental.merge_export_by_day(spark, raw.where(noon), f"{scratch}/parts")
    incremental.merge_export_by_day(spark, raw, f"{scratch}/parts")
    assert multiset(incremental.read_merged_table(spark, f"{scratch}/parts")) == multiset(clean_orders(raw))


def test_merging_one_day_again_does_not_hide_earlier_days(spark, scratch):
    raw = _history(spark)
    incremental.remerge_day(spark, raw, f"{scratch}/again", "2017-01-04")
    incremental.merge_export_by_day(spark, raw, f"{scratch}/again")
    assert multiset(incremental.read_merged_table(spark, f"{scratch}/again")) == multiset(clean_orders(raw))


def test_clean_job_audit_matches_standalone_audits(spark, scratch, data_dir):
    from orderlens.operators import cleaning, quality
    from orderlens.sources.export import read_order_export

    export = f"{data_dir}/odd/order_export.parquet"
    result = jobs.clean_orders_job(spark, export, f"{scratch}/clean")
    lines = cleaning.normalise_lines(read_order_export(spark, export))
    audit = quality.clean_audit_counts(lines).first()
    assert (result.rows_read, result.duplicates_removed, result.incomplete_dropped, result.rows_written) == tuple(audit)
    nulls = quality.null_profile(cleaning.drop_duplicate_lines(lines)).first().asDict()
    assert result.null_counts == nulls


def test_streams_keep_no_state_and_compact_their_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 3)
    raw = _history(spark)
    _land(raw, f"{scratch}/landing")
    query = streams.start_clean_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp", max_files_per_trigger=1)
    query.awaitTermination()
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
    parts = storage.log_parts(spark, f"{scratch}/table")
    assert len(parts.rest) == 1 and len(parts.batches) < 3
    assert multiset(streams.read_clean_stream_table(spark, f"{scratch}/table")) == multiset(clean_orders(raw))


def test_tables_written_together_appear_together(spark, scratch):
    place, one, two = f"{scratch}/pair", spark.range(3), spark.range(5)
    assert storage.write_together({"one": one, "two": two}, place) == {"one": 3, "two": 5}
    broken = two.select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        storage.write_together({"one": two, "two": broken}, place)
    assert [storage.read_together(spark, place, name).count() for name in ("one", "two")] == [3, 5]


def test_clean_stream_picks_up_files_that_land_after_a_stop(spark, scratch):
    raw = _history(spark)
    day = F.to_date("exported_at")
    _land(raw.filter(day <= "2017-01-02"), f"{scratch}/landing")
    table, cp = f"{scratch}/table", f"{scratch}/cp"
    streams.start_clean_stream(spark, f"{scratch}/landing", table, cp).awaitTermination()
    raw.filter(day > "2017-01-02").withColumn("d", day).write.mode("append").partitionBy("d").parquet(f"{scratch}/landing")
    streams.start_clean_stream(spark, f"{scratch}/landing", table, cp, max_files_per_trigger=1).awaitTermination()
    assert multiset(streams.read_clean_stream_table(spark, table)) == multiset(clean_orders(raw))
