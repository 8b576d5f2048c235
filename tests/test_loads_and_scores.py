"""Loading CSV drops, merging half-day loads with their ledger, and scoring with a stored model."""

from __future__ import annotations

import datetime
import os

import pytest
from orderlens.operators.cleaning import MissingFieldError, clean_orders
from orderlens.plans import csv_drop, ledger
from orderlens.sources import storage
from orderlens.sources.export import read_order_csv
from tests.helpers import export_rows, multiset

HEADERS = {"Category": "category_name", "City": "order_city", "Total": "order_item_total"}


def _file(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        out.write(text)
    return f"{folder}/{name}"


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    _file(scratch, "a.csv", 'Category,City,Total\nBoots,"Al, der",1\n')
    _file(scratch, "b.csv", 'Total,Note,City,Category\n2,x,,"Ca\nps"\n')
    _file(scratch, "em pty.csv", "")
    _file(scratch, "with %20.csv", "Category,City,Total\nHats,x,3\n")
    assert multiset(read_order_csv(spark, scratch, headers=HEADERS)) == multiset([("Boots", "Al, der", "1"), ("Ca\nps", None, "2"), ("Hats", "x", "3")])
    _file(scratch, "c.csv", "Category,City\nBoots,Alder\n")
    with pytest.raises(MissingFieldError, match="c.csv.*Total"):
        read_order_csv(spark, scratch, headers=HEADERS)


def _drop(spark, folder, month, rows, without=None, reverse=False):
    """One month's CSV files of made-up export rows."""
    fields = [f for f in csv_drop.EXPORT_TO_CANONICAL if f != without]
    chosen = export_rows(spark, rows).select(*(fields[::-1] if reverse else fields))
    chosen.coalesce(1).write.options(header=True, escape='"').csv(f"{folder}/export_year=2018/export_month={month}")


def test_drop_sets_aside_months_without_a_required_field(spark, scratch):
    drop = f"{scratch}/drop"
    boots, caps = {"sales_per_customer": "10.005"}, {"category_name": "Caps", "sales_per_customer": "3"}
    _drop(spark, drop, 1, [boots, boots, caps, {"category_name": None}])
    _drop(spark, drop, 2, [boots], reverse=True)
    _drop(spark, drop, 3, [caps, caps], without="late_delivery_risk")
    _drop(spark, drop, 4, [{"sales_per_customer": "none"}])
    found = csv_drop.load_csv_drop(spark, drop, f"{scratch}/layer", f"{scratch}/aside")
    assert [tuple(r) for r in found.orderBy("export_month").collect()] == [
        (2018, 1, "loaded", None, 4, 2, 13.01),
        (2018, 2, "loaded", None, 1, 1, 10.01),
        (2018, 3, "quarantined", "late_delivery_risk", 2, 0, 0.0),
        (2018, 4, "loaded", None, 1, 0, 0.0),
    ]
    stored = storage.read_together(spark, f"{scratch}/layer", "orders_clean")
    assert multiset(stored) == multiset(clean_orders(export_rows(spark, [boots, caps])))
    (version,) = os.listdir(f"{scratch}/aside")
    aside, source = (f"{root}/export_year=2018/export_month=3" for root in (f"{scratch}/aside/{version}", drop))
    kept = [name for name in os.listdir(aside) if name.endswith(".csv")]
    assert kept == [name for name in os.listdir(source) if name.endswith(".csv")]
    assert all(open(f"{aside}/{name}", "rb").read() == open(f"{source}/{name}", "rb").read() for name in kept)


def _loads(spark):
    """Made-up export rows in five half-days, with re-sent lines, an incomplete one and one load without a usable line."""
    day = datetime.datetime(2018, 3, 1)
    sent = [
        (day.replace(hour=1), {}), (day.replace(hour=2), {}), (day.replace(hour=12), {}), (day.replace(hour=23), {"order_city": "Late"}),
        (day.replace(day=2), {"order_city": "Late"}), (day.replace(day=2), {"order_date_dateorders": "1/5/2017 3:00"}),
        (day.replace(day=3), {"sales_per_customer": None}), (day.replace(day=4, hour=15), {}),
    ]
    return export_rows(spark, [dict(row, exported_at=at, order_item_id=i) for i, (at, row) in enumerate(sent)])


LEDGER = [("2018-03-01", 1, 2, 1, 1, 0), ("2018-03-01", 2, 2, 2, 1, 1), ("2018-03-02", 1, 2, 2, 1, 1),
          ("2018-03-03", 1, 1, 0, 0, 0), ("2018-03-04", 2, 1, 1, 0, 1)]


@pytest.mark.parametrize("most", [None, 1, 2])
def test_ledger_does_not_depend_on_the_loads_a_run_takes(spark, scratch, most):
    raw = _loads(spark)
    while ledger.merge_loads(spark, raw, scratch, most):
        pass
    assert ledger.merge_loads(spark, raw, scratch) == 0
    found = [(str(r[0]), *r[1:]) for r in ledger.read_ledger(spark, scratch).orderBy("export_day", "load_no").collect()]
    assert found == LEDGER
    assert multiset(ledger.read_layer(spark, scratch)) == multiset(clean_orders(raw))


def test_merge_resumes_after_a_stop_between_rows_and_ledger(spark, scratch, monkeypatch):
    raw, append = _loads(spark), storage.append_batch
    ledger.merge_loads(spark, raw, scratch, 1)

    def stop_before_ledger(df, location, **options):
        if location.endswith("/ledger"):
            raise RuntimeError("stopped")
        return append(df, location, **options)

    monkeypatch.setattr(storage, "append_batch", stop_before_ledger)
    with pytest.raises(RuntimeError, match="stopped"):
        ledger.merge_loads(spark, raw, scratch)
    assert ledger.read_layer(spark, scratch).count() == 1
    monkeypatch.undo()
    assert ledger.merge_loads(spark, raw, scratch) == 4
    assert multiset(ledger.read_layer(spark, scratch)) == multiset(clean_orders(raw))


def test_load_that_arrives_late_is_merged(spark, scratch):
    raw = _loads(spark)
    ledger.merge_loads(spark, raw.where("exported_at >= '2018-03-02'"), scratch)
    assert ledger.merge_loads(spark, raw, scratch) == 2
    assert multiset(ledger.read_layer(spark, scratch)) == multiset(clean_orders(raw))
