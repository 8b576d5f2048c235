"""Line history, harmonised names, global ranks, exact sums and repeated selections."""

from __future__ import annotations

import datetime
import random
from unicodedata import normalize

from pyspark.sql import functions as F

from orderlens.operators import requests
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.features import order_features
from orderlens.operators.measures import exact_mean, exact_sum
from orderlens.operators.ranking import with_places
from orderlens.plans import harmonise, line_history
from orderlens.sources import storage
from tests.helpers import export_rows, multiset


def _seen(day: int, **values) -> dict:
    return {"order_item_id": 1, "exported_at": datetime.datetime(2018, 8, day), **values}


def test_history_is_the_same_whatever_the_order_of_loads(spark, scratch):
    open_, held = {"order_status": "PENDING"}, {"order_status": "ON_HOLD"}
    days = [_seen(1, **open_), _seen(3, **held), _seen(5, **open_), _seen(6, **open_), _seen(7, order_id=2, **held)]
    other = {"order_item_id": 2, "exported_at": datetime.datetime(2018, 8, 4), "sales_per_customer": "NaN"}
    rows = [*days, days[0], other, dict(other, exported_at=datetime.datetime(2018, 8, 9))]
    assert line_history.load_line_history(spark, export_rows(spark, rows), f"{scratch}/once") == 7
    # The third day comes last, and splits what had been one version.
    for part in (rows[2:], rows[:1], rows[1:2], rows):
        line_history.load_line_history(spark, export_rows(spark, part), f"{scratch}/parts")
    once, parts = (line_history.read_line_history(spark, f"{scratch}/{t}") for t in ("once", "parts"))
    assert multiset(once) == multiset(parts)
    found = once.orderBy("order_item_id", "version").select("order_item_id", "version", F.day("valid_from"), F.day("valid_to"), "changed_columns")
    assert [tuple(r) for r in found.collect()] == [
        (1, 1, 1, 3, []), (1, 2, 3, 5, ["order_status"]), (1, 3, 5, 7, ["order_status"]),
        (1, 4, 7, None, ["order_id", "order_status"]), (2, 1, 4, None, []),
    ]
    assert line_history.lines_as_of(once, "2018-08-03 12:00").select("order_item_id", "order_status").collect() == [(1, "ON_HOLD")]


def test_loading_an_export_again_stores_nothing(spark, scratch):
    rows = export_rows(spark, [_seen(1), _seen(2, order_status="CLOSED")])
    line_history.load_line_history(spark, rows, scratch)
    before = storage.complete_copies(spark, f"{scratch}/history")
    assert line_history.load_line_history(spark, rows, scratch) == 0
    assert storage.complete_copies(spark, f"{scratch}/history") == before


def test_a_stop_between_sightings_and_history_is_made_good(spark, scratch):
    rows = export_rows(spark, [_seen(1), _seen(2, order_status="CLOSED")])
    line_history.load_line_history(spark, rows.limit(0), scratch)
    assert line_history.read_line_history(spark, scratch).isEmpty()
    seen = line_history.normalise_lines(rows, keep=["order_item_id", "exported_at", "order_id"])
    storage.append_batch(seen.select(*line_history.SIGHTINGS_SCHEMA.names), f"{scratch}/sightings")
    assert line_history.load_line_history(spark, rows, scratch) == 0
    assert line_history.read_line_history(spark, scratch).count() == 2


def test_names_differing_in_case_form_and_outer_space_get_one_spelling(spark, scratch):
    # Made-up cities: one decomposed, one followed by an em space.
    decomposed, spaced = "Me\u0301ra", "M\u00e9ra\u2003"
    cities = ["M\u00e9ra", decomposed, "M\u00c9RA\t", spaced, "Mera", "stra\u00dfe", "STRASSE", "New Port", "Newport", "\t", "", None]
    rows = [{"order_city": c, "order_item_total": str(n)} for n, c in enumerate(cities)] + [{"order_city": "M\u00c9RA\t", "order_item_total": "0"}]
    clean = clean_orders(export_rows(spark, rows))
    harmonise.harmonise_names(spark, clean, f"{scratch}/map", f"{scratch}/layer")
    found = harmonise.read_spellings(spark, f"{scratch}/map").where("column_name = 'order_city'")
    assert {(r.value, r.lines, r.preferred) for r in found.collect()} == {
        # Two lines each have the composed spellings, so the smaller one wins.
        ("M\u00e9ra", 1, "M\u00c9RA"), (decomposed, 1, "M\u00c9RA"), ("M\u00c9RA\t", 2, "M\u00c9RA"), (spaced, 1, "M\u00c9RA"),
        ("Mera", 1, "Mera"), ("stra\u00dfe", 1, "STRASSE"), ("STRASSE", 1, "STRASSE"), ("New Port", 1, "New Port"), ("Newport", 1, "Newport"),
        ("\t", 1, ""), ("", 1, ""),
    }
    layer = harmonise.read_harmonised(spark, f"{scratch}/layer")
    assert layer.count() == clean.count() - 1  # two lines of 0 became equal
    assert layer.where("order_city IS NULL").count() == 1
    again = harmonise.with_preferred_names(layer, harmonise.spelling_map(layer))
    assert multiset(again) == multiset(layer)


def test_spelling_map_matches_a_plain_count(spark, data_dir):
    clean = clean_orders(spark.read.parquet(f"{data_dir}/odd/order_export.parquet"))
    counts, names = {}, {}
    for (city,), n in multiset(clean.select("order_country").dropna()).items():
        counts[city] = n
        name = normalize("NFD", normalize("NFD", city.strip()).casefold())
        names.setdefault(name, {}).setdefault(city.strip(), 0)
        names[name][city.strip()] += n
    best = {name: min(spellings, key=lambda s: (-spellings[s], s)) for name, spellings in names.items()}
    expected = {(c, n, best[normalize("NFD", normalize("NFD", c.strip()).casefold())]) for c, n in counts.items()}
    found = harmonise.spelling_map(clean).where("column_name = 'order_country'").select("value", "lines", "preferred")
    assert {tuple(r) for r in found.collect()} == expected


def test_places_and_running_totals_match_a_plain_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(50), n, rng.randrange(9)) for n in range(3000)]
    table = spark.createDataFrame(rows, "g string, x int, id int, v int").repartition(7)
    found = with_places(table, [F.desc("x"), F.asc("id")], within=["g"], running="v")
    expected = set()
    for group in ("a", "b", None):
        total, whole = 0, sum(r[3] for r in rows if r[0] == group)
        for place, row in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1):
            total += row[3]
            expected.add((*row, place, total, whole))
    assert {tuple(r) for r in found.collect()} == expected
    assert with_places(table.limit(0), [F.asc("id")]).isEmpty()


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    values = [0.1, 0.2, 0.3, 1e16, -1e16, None] * 50
    results = set()
    for seed in range(4):
        random.Random(seed).shuffle(values)
        table = spark.createDataFrame([(v,) for v in values], "v double").repartition(seed + 1)
        results.add(tuple(table.agg(exact_sum("v"), exact_mean("v")).first()))
    assert results == {(30.0, 30.0 / 250)}
    odd = spark.createDataFrame([(1, 1.5), (1, float("nan")), (2, 1e300), (2, 1.0), (3, None)], "k int, v double")
    found = {r.k: r.total for r in odd.groupBy("k").agg(exact_sum("v").alias("total")).collect()}
    assert found[1] != found[1] and found[2] == 1e300 and found[3] is None


def test_equal_selections_are_answered_once(spark):
    features = order_features(clean_orders(export_rows(spark, [{}, {"order_country": "Norrland"}])))
    asked = [(1, ["Valdoria", "Norrland"], [], []), (2, ["Norrland", "Valdoria", "Valdoria"], [], []), (3, [], [], [1900]), (4, [], [], [1900])]
    selections = spark.createDataFrame(asked, "request_id long, countries array<string>, categories array<string>, years array<int>")
    given = []

    def panel(rows, distinct):
        given.append(distinct.count())
        return requests.kpis_per_request(rows, distinct)

    answers = requests.once_per_selection(panel, features, selections)
    assert given == [2]
    assert multiset(answers) == multiset(requests.kpis_per_request(features, selections))
