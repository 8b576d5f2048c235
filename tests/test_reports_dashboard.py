"""Reports and dashboard panels on hand-made rows: rounding, NULL groups, ties and empty selections."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.operators import dashboard, requests
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.features import order_features
from orderlens.schema import FEATURE_SCHEMA
from tests.helpers import export_rows, multiset


# One country name in composed and in decomposed Unicode form.
COMPOSED = "M\u00e9ridia"
DECOMPOSED = "Me\u0301ridia"


def features_of(spark, rows):
    """Feature rows from made-up export rows (see tests.helpers for the defaults)."""
    return order_features(clean_orders(export_rows(spark, rows)))


def test_selection_semantics(spark):
    rows = [
        {"order_country": "Valdoria", "order_date_dateorders": "1/5/2016 1:00"},
        {"order_country": DECOMPOSED, "order_date_dateorders": "1/5/2017 1:00"},
        {"order_country": DECOMPOSED, "order_date_dateorders": "1/5/2017 1:00", "category_name": "Tents"},
        {"order_country": None, "order_date_dateorders": "1/5/2017 1:00"},
        {"order_country": " Valdoria", "order_date_dateorders": "1/5/2015 1:00", "category_name": "Ropes"},
    ]
    feats = features_of(spark, rows)
    assert dashboard.select_orders(feats).count() == feats.count() == 5
    assert dashboard.select_orders(feats, ["Valdoria", "Valdoria"]).count() == 2
    assert dashboard.select_orders(feats, [COMPOSED]).count() == 0
    assert dashboard.select_orders(feats, [None]).count() == 0
    assert dashboard.select_orders(feats, [None, "Valdoria"]).count() == 2
    assert dashboard.select_orders(feats, years=[1900]).count() == 0
    assert dashboard.select_orders(feats, [DECOMPOSED], ["Tents"], [2017]).count() == 1
    empty = dashboard.select_orders(feats, years=[1900])
    assert tuple(dashboard.kpi_totals(empty).first()) == (0, 0.0, 0.0, 0.0, 0.0)
    assert dashboard.country_count(empty).first()[0] == 0
    assert dashboard.top_categories(empty).count() == 0
    assert dashboard.country_count(feats).first()[0] == 2


def test_top_k_ties_are_broken_on_keys(spark):
    rows = [{"category_name": f"C{i:02d}", "sales_per_customer": "10"} for i in range(12)]
    top = dashboard.top_categories(features_of(spark, rows)).collect()
    assert [r.category_name for r in top] == [f"C{i:02d}" for i in range(10)]
    lines = [{"sales_per_customer": "10", "order_date_dateorders": f"1/{d}/2017 1:00"} for d in range(1, 31)]
    top_lines = dashboard.top_order_lines(features_of(spark, lines)).collect()
    assert [r.order_date.day for r in top_lines] == list(range(1, 26))
    same = [{"sales_per_customer": "10"}, {"sales_per_customer": "10", "order_status": "CLOSED"}]
    assert dashboard.top_order_lines(features_of(spark, same)).count() == 2


def test_filter_options_sort_and_exactness(spark):
    rows = [
        {"order_country": "Méridia", "order_date_dateorders": "1/5/2016 1:00"},
        {"order_country": "Méridia", "order_date_dateorders": "1/5/2015 1:00"},
        {"order_country": None, "category_name": ""},
    ]
    out = [(r.option, r.value) for r in dashboard.filter_options(features_of(spark, rows)).collect()]
    assert ("country", "Méridia") in out and ("country", "Méridia") in out
    assert ("category", "") in out and ("category", "Boots") in out
    years = [v for o, v in out if o == "year"]
    assert years == ["2015", "2016", "2018"]
    assert all(v is not None for _, v in out)


def test_snapshot_panels_come_from_one_slice(spark, data_dir):
    from orderlens.plans import catalog

    feats = catalog.feature_rows(spark, f"{data_dir}/sf0.001")
    with dashboard.snapshot(feats, ["Valdoria"], [], [2016, 2017]) as panels:
        assert set(panels) == set(dashboard.PANELS)
        kpi = panels["kpi_totals"].first()
        assert kpi.total_orders == panels["delivery_status_mix"].agg(F.sum("orders")).first()[0]
        assert panels["country_count"].first()[0] == 1


def _brute_force(feats, reqs, panel):
    """Filter once per request with select_orders and run the single-selection panel."""
    parts = []
    for r in reqs.collect():
        sliced = dashboard.select_orders(feats, r.countries, r.categories, r.years)
        parts.extend((r.request_id, *row) for row in panel(sliced).collect())
    return parts


@pytest.mark.parametrize(
    "many, single",
    [
        (requests.top_categories_per_request, dashboard.top_categories),
        (requests.delivery_status_mix_per_request, dashboard.delivery_status_mix),
        (requests.country_performance_per_request, dashboard.country_performance),
        (requests.monthly_trend_per_request, dashboard.monthly_trend),
        (requests.risk_by_mode_per_request, dashboard.risk_by_mode),
        (requests.top_order_lines_per_request, dashboard.top_order_lines),
    ],
)
def test_per_request_panels_equal_one_filter_per_request(spark, data_dir, many, single):
    from orderlens.plans import catalog

    feats = catalog.feature_rows(spark, f"{data_dir}/odd").persist()
    reqs = catalog.dashboard_requests(spark, f"{data_dir}/odd").limit(12)
    assert multiset(many(feats, reqs)) == multiset(_brute_force(feats, reqs, single))


def test_kpis_per_request_equal_one_filter_per_request(spark, data_dir):
    from orderlens.plans import catalog

    feats = catalog.feature_rows(spark, f"{data_dir}/odd").persist()
    reqs = catalog.dashboard_requests(spark, f"{data_dir}/odd")
    got = {r.request_id: tuple(r)[1:] for r in requests.kpis_per_request(feats, reqs).collect()}
    assert len(got) == reqs.count()
    for r in reqs.collect():
        sliced = dashboard.select_orders(feats, r.countries, r.categories, r.years)
        expect = tuple(dashboard.kpi_totals(sliced).first()) + tuple(dashboard.country_count(sliced).first())
        assert got[r.request_id] == pytest.approx(expect), r.request_id


def test_request_lists_with_nulls_and_repeats(spark):
    feats = features_of(spark, [{"order_country": "A"}, {"order_country": "B"}, {"order_country": None}])
    reqs = spark.createDataFrame(
        [
            (1, [], [], []),
            (2, ["A", "A"], [], []),
            (3, [None], [], []),
            (4, ["a"], [], []),
            (5, ["A", None], ["Boots"], [2018, 2018]),
        ],
        "request_id bigint, countries array<string>, categories array<string>, years array<int>",
    )
    got = {r.request_id: (r.total_orders, r.country_count) for r in requests.kpis_per_request(feats, reqs).collect()}
    assert got == {1: (3, 2), 2: (1, 1), 3: (0, 0), 4: (0, 0), 5: (1, 1)}


def test_feature_schema_declared(spark):
    feats = features_of(spark, [{}])
    assert [f.name for f in feats.schema] == FEATURE_SCHEMA.fieldNames()
    assert feats.first().order_date == datetime.datetime(2018, 7, 2, 1, 0)


def test_snapshot_per_request_long_form(spark, data_dir):
    import json

    from orderlens.plans import catalog

    feats = catalog.feature_rows(spark, f"{data_dir}/sf0.001")
    reqs = catalog.dashboard_requests(spark, f"{data_dir}/sf0.001").orderBy("request_id").limit(6)
    snap = requests.snapshot_per_request(feats, reqs).collect()
    by_panel = {}
    for r in snap:
        by_panel.setdefault((r.request_id, r.panel), []).append((r.position, json.loads(r.row)))
    for req in reqs.collect():
        sliced = dashboard.select_orders(feats, req.countries, req.categories, req.years)
        kpi = by_panel[(req.request_id, "kpi_totals")]
        assert [p for p, _ in kpi] == [1]
        assert kpi[0][1]["total_orders"] == sliced.count()
        assert kpi[0][1]["country_count"] == dashboard.country_count(sliced).first()[0]
        for panel in ("top_categories", "delivery_status_mix", "country_performance", "monthly_trend", "risk_by_mode", "top_order_lines"):
            rows = sorted(by_panel.get((req.request_id, panel), []), key=lambda x: x[0])
            assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
            expect = [r.asDict() for r in dashboard.PANELS[panel](sliced).collect()]
            got = [row for _, row in rows]
            if panel == "top_order_lines":
                assert [g["sales_per_customer"] for g in got] == [e["sales_per_customer"] for e in expect]
            else:
                assert got == expect, panel
