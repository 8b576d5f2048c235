"""Edge rows through the clean and feature stages, under both ANSI settings and several time zones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.functions import parsing
from orderlens.operators import cleaning, quality
from orderlens.operators.features import order_features
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA, FEATURE_SCHEMA
from tests.helpers import columns_and_types, export_rows

# Made up for the test, with deliberately malformed values:
# (category, total, late, real, scheduled, benefit, sales, order time); None is a missing field.
EDGE_ROWS = [
    (" Tents ", "500", "1", "5", "4", "125", "500", "1/31/2018 22:56"),
    ("Tents", "500", "1", "5", "4", "125", "500", "1/31/2018 22:56"),
    ("Tents", "100", "0", "4", "4", "100", "200", "3/31/2018 0:05"),
    ("Boots", "99.99", "1", "1", "0", "0", "0", "4/1/2018 9:00"),
    ("Boots", "50", "0", "2", "4", "-25", "50", "12/31/2017 23:59"),
    ("Boots", None, "0", None, "2", None, "10", "6/1/2018 1:00"),
    (" ", "10", "0", "2.7", "2", "5", "10", "3/11/2018 2:30"),
    (None, "10", "0", "2", "2", "5", "10", "7/2/2018 1:00"),
    ("Boots", "10", "0", "2", "2", "5", "10", "2/30/2018 1:00"),
    ("Boots", "10", "0", "2", "2", "5", "NaN", "7/3/2018 1:00"),
]
FIELDS = [
    "category_name", "order_item_total", "late_delivery_risk", "days_for_shipping_real",
    "days_for_shipment_scheduled", "benefit_per_order", "sales_per_customer", "order_date_dateorders",
]


def edge_export(spark):
    return export_rows(spark, [dict(zip(FIELDS, row)) for row in EDGE_ROWS])


@pytest.fixture(params=[("true", "UTC"), ("false", "America/New_York"), ("true", "Asia/Kolkata")])
def session_settings(spark, request):
    ansi, zone = request.param
    old = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def test_audit_figures_of_edge_rows(spark, session_settings):
    lines = cleaning.normalise_lines(edge_export(spark))
    audit = quality.duplicate_audit(lines).first()
    assert (audit.rows_before, audit.rows_after, audit.duplicates_removed) == (10, 9, 1)
    nulls = quality.null_profile(cleaning.drop_duplicate_lines(lines)).first().asDict()
    assert {k: v for k, v in nulls.items() if v} == {
        "category_name": 1,
        "order_item_total": 1,
        "real_shipping_days": 1,
        "benefit_per_order": 1,
        "order_date": 1,
    }
    counts = quality.clean_audit_counts(lines).first()
    assert tuple(counts) == (10, 1, 3, 6)


def test_features_of_edge_rows(spark, session_settings):
    clean = cleaning.clean_orders(edge_export(spark))
    assert columns_and_types(clean.schema) == columns_and_types(CLEAN_SCHEMA)
    feats = order_features(clean)
    assert columns_and_types(feats.schema) == columns_and_types(FEATURE_SCHEMA)
    got = {
        (r.category_name, r.order_date): r
        for r in feats.collect()
    }
    assert len(got) == 6
    t = datetime.datetime
    expect = {
        ("Tents", t(2018, 1, 31, 22, 56)): (1, "Yes", "High Profit", 2018, 1, 1, "Delayed", "High Value", 0.25, 1.25, 0),
        ("Tents", t(2018, 3, 31, 0, 5)): (0, "No", "Medium Profit", 2018, 3, 1, "On or Ahead", "Medium Value", 0.5, 1.0, 0),
        ("Boots", t(2018, 4, 1, 9, 0)): (1, "Yes", "Low Profit", 2018, 4, 2, "Delayed", "Low Value", 0.0, None, 0),
        ("Boots", t(2017, 12, 31, 23, 59)): (-2, "No", "Low Profit", 2017, 12, 4, "On or Ahead", "Low Value", -0.5, 0.5, 1),
        ("Boots", t(2018, 6, 1, 1, 0)): (None, "No", "Low Profit", 2018, 6, 2, "Delayed", "Low Value", None, None, 0),
        ("", t(2018, 3, 11, 2, 30)): (0, "No", "Medium Profit", 2018, 3, 1, "On or Ahead", "Low Value", 0.5, 1.0, 0),
    }
    for key, values in expect.items():
        r = got[key]
        assert (
            r.shipping_delay, r.high_risk_delivery, r.profit_category, r.order_year, r.order_month, r.order_quarter,
            r.delivery_performance, r.order_value_segment, r.profit_margin, r.shipping_efficiency, r.is_loss_order,
        ) == values, key


def test_strict_mode_fails_on_bad_date(spark):
    clean = cleaning.clean_orders(edge_export(spark), strict=True)
    with pytest.raises(PySparkException, match="2/30/2018"):
        clean.collect()


def test_number_parsing_rules(spark, session_settings):
    # Made-up number texts, many deliberately malformed.
    texts = ["3", "3.0", "2.5", "-2.7", " 4 ", "NaN", "nan", "n/a", "yes", "1,234.50", "", "1e3", "Infinity", "+5", ".5", "5.", "1d", "3\t", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from orderlens.functions.parsing import lenient_double, lenient_int

    rows = df.select("t", lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    got = {r.t: (r.d, r.i) for r in rows}
    assert got["3"] == (3.0, 3) and got["3.0"] == (3.0, 3) and got["2.5"] == (2.5, 2)
    assert got["-2.7"] == (-2.7, -2) and got[" 4 "] == (4.0, 4)
    assert got["NaN"][0] != got["NaN"][0] and got["NaN"][1] is None
    for bad in ["nan", "n/a", "yes", "1,234.50", "", "Infinity", "1d", "3\t", None]:
        assert got[bad] == (None, None), bad
    assert got["1e3"] == (1000.0, 1000) and got["+5"] == (5.0, 5) and got[".5"] == (0.5, 0) and got["5."] == (5.0, 5)


def test_order_time_parsing(spark, session_settings):
    from orderlens.functions.parsing import parse_order_time

    # Made-up order times, several deliberately malformed.
    texts = {
        "3/13/2016 2:30": datetime.datetime(2016, 3, 13, 2, 30),
        "03/04/2015 20:48": datetime.datetime(2015, 3, 4, 20, 48),
        "2/30/2017 1:00": None,
        "13/1/2016 1:00": None,
        "5/4/2016 10:03:22": None,
        " 5/4/2016 10:03": None,
        "5/4/2016 10:03 ": None,
        "5/4/16 10:03": None,
        "2016-05-04 10:03": None,
        "unknown": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_order_time("t").alias("ts")).collect()}
    assert got == texts
    assert dict(df.select(parse_order_time("t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_trim_keeps_tabs_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Same Day  ",), ("Same Day\t",), ("SAME  DAY",), ("   ",), (None,)], "shipping_mode string")
    out = [r[0] for r in cleaning.trim_text_columns(df, ["shipping_mode"]).collect()]
    assert out == ["Same Day", "Same Day\t", "SAME  DAY", "", None]
    twice = cleaning.trim_text_columns(cleaning.trim_text_columns(df, ["shipping_mode"]), ["shipping_mode"])
    assert [r[0] for r in twice.collect()] == out


def test_conform_names_missing_field(spark):
    raw = edge_export(spark).drop("order_city", "payment_type")
    with pytest.raises(ValueError, match="order_city, payment_type"):
        cleaning.conform_columns(raw)


def test_dedup_is_idempotent_and_keeps_case_and_unicode_forms(spark):
    rows = [
        {"shipping_mode": "Same Day"},
        {"shipping_mode": " Same Day "},
        {"shipping_mode": "SAME DAY"},
        {"order_country": "Méridia"},
        {"order_country": "Méridia"},
        {"order_item_quantity": "3"},
        {"order_item_quantity": "3.0"},
    ]
    lines = cleaning.normalise_lines(export_rows(spark, rows))
    once = cleaning.drop_duplicate_lines(lines, CANONICAL_COLUMNS)
    assert once.count() == 5
    assert cleaning.drop_duplicate_lines(once, CANONICAL_COLUMNS).count() == 5


def test_empty_category_survives_and_null_country_is_kept(spark):
    clean = cleaning.clean_orders(export_rows(spark, [{"category_name": "   "}, {"order_country": None}]))
    rows = clean.select("category_name", "order_country").collect()
    assert sorted(rows, key=str) == sorted([("", "Valdoria"), ("Boots", None)], key=str)


def test_incomplete_lines_keep_repeats(spark):
    lines = cleaning.normalise_lines(export_rows(spark, [{}, {}, {"sales_per_customer": "n/a"}]))
    assert cleaning.drop_incomplete_lines(lines).count() == 2


def test_clean_stage_reads_only_needed_columns(spark, data_dir):
    from orderlens.sources.export import read_order_export

    raw = read_order_export(spark, f"{data_dir}/sf0.001/order_export.parquet")
    plan = cleaning.clean_orders(raw)._jdf.queryExecution().executedPlan().toString()
    assert "product_name" not in plan and "market" not in plan
    assert F is not None


def test_restore_order_time_from_iso_text(spark, session_settings):
    from orderlens.operators.features import restore_order_time

    df = spark.createDataFrame(
        [("2018-01-31T22:56:00.000+05:30",), ("2016-03-13T02:30:00.000Z",), (None,)], "order_date string"
    )
    got = [r.order_date for r in restore_order_time(df).collect()]
    assert got == [datetime.datetime(2018, 1, 31, 22, 56), datetime.datetime(2016, 3, 13, 2, 30), None]
    typed = spark.createDataFrame([(datetime.datetime(2018, 1, 1, 1, 0),)], "order_date timestamp_ntz")
    assert restore_order_time(typed).first().order_date == datetime.datetime(2018, 1, 1, 1, 0)


def test_strict_numbers_fail_naming_the_value(spark):
    lines = cleaning.normalise_lines(export_rows(spark, [{}, {"sales_per_customer": "1,234.50"}]), strict=True)
    with pytest.raises(PySparkException, match="1,234.50"):
        lines.collect()
    ok = cleaning.normalise_lines(export_rows(spark, [{}, {"sales_per_customer": "NaN"}]), strict=True)
    assert ok.count() == 2


def test_line_breaks_signs_and_long_years_are_not_numbers_or_times(spark):
    texts = ["5\n", "5\r\n", "NaN\n", "3/13/+12016 2:30", "3/13/-2016 2:30", "3/13/12016 2:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(row == (None, None) for row in df.select(parsing.lenient_double("t"), parsing.parse_order_time("t")).collect())
