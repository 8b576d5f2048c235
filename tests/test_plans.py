"""Physical plans: pushdown, pruning, top-k, partial aggregation and no Python in the hot path."""

from __future__ import annotations

import pytest

from orderlens.operators import cleaning, dashboard, quality, requests
from orderlens.operators.order_table import order_table
from orderlens.plans import catalog, jobs
from tests.helpers import export_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_features(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("plans"))
    jobs.clean_orders_job(spark, f"{data_dir}/sf0.001/order_export.parquet", f"{root}/clean")
    jobs.feature_orders_job(spark, f"{root}/clean", f"{root}/features", partition_by_year=True)
    return jobs.read_feature_layer(spark, f"{root}/features")


def test_selection_reaches_the_scan(stored_features):
    plan = plan_of(dashboard.select_orders(stored_features, ["Valdoria"], [], [2016]))
    assert "PushedFilters: [IsNotNull(order_country), EqualTo(order_country,Valdoria)" in plan or "In(order_country" in plan
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_panels_read_only_their_columns(stored_features):
    plan = plan_of(dashboard.delivery_status_mix(stored_features))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert read_schema == "ReadSchema: struct<delivery_status:string>"


def test_top_lines_use_take_ordered(stored_features):
    assert "TakeOrderedAndProject" in plan_of(dashboard.top_order_lines(stored_features))


def test_no_python_udf_in_queries(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    for df in (
        catalog.orders_by_country(spark, source),
        catalog.top_order_lines(spark, source),
        catalog.dashboard_kpis_per_request(spark, source),
        catalog.malformed_value_report(spark, source),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_request_panels_do_not_cross_join(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    feats = catalog.feature_rows(spark, source)
    reqs = catalog.dashboard_requests(spark, source)
    for df in (requests.kpis_per_request(feats, reqs), requests.top_order_lines_per_request(feats, reqs)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_cell_top_k_limits_before_the_shuffle(spark, data_dir):
    feats = catalog.feature_rows(spark, f"{data_dir}/sf0.001")
    plan = plan_of(requests.top_line_candidates(feats))
    assert "WindowGroupLimit" in plan


def test_lines_are_grouped_only_after_they_meet(spark):
    lines = cleaning.normalise_lines(export_rows(spark, [{}, {}]))
    for df in (cleaning.drop_duplicate_lines(lines), quality.line_counts(lines)):
        plan = plan_of(df)
        assert plan.count("Exchange") == 1
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_signed_zeros_and_nan_are_the_same_line(spark):
    # Made up for the test: numbers that differ in their bits only.
    rows = [{"benefit_per_order": v, "order_date_dateorders": None} for v in ("0", "-0.0", "NaN", "NaN")]
    lines = cleaning.normalise_lines(export_rows(spark, rows))
    assert cleaning.drop_duplicate_lines(lines).count() == 2
    assert cleaning.drop_duplicate_lines(lines.select("benefit_per_order")).count() == 2


def test_order_table_shuffles_once_by_line_and_once_by_order(spark):
    plan = plan_of(order_table(export_rows(spark, [{}])))
    assert plan.count("Exchange") == 2
    assert "Sort [" not in plan[plan.rindex("Exchange"):]
