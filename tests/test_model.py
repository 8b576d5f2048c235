"""Model rows, split, encoding and the forest's held-out quality."""

from __future__ import annotations

import pytest
from orderlens.plans import catalog, jobs


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return catalog.feature_rows(spark, f"{data_dir}/sf0.01").persist()


def test_importance_is_shared_out_among_the_inputs(spark, features):
    settings = [
        (1, "late_delivery_risk", ["real_shipping_days", "order_month"], ["shipping_mode", "order_year"], 5, 4, 1, 0.8),
        (2, "late_delivery_risk", [], ["shipping_mode", "category_name"], 5, 4, 1, 0.8),
    ]
    runs = spark.createDataFrame(
        settings,
        "run_id long, label_column string, numeric_inputs array<string>, categorical_inputs array<string>, "
        "num_trees int, max_depth int, seed long, train_fraction double",
    )
    found = {(r.run_id, r.input_name): r.importance for r in jobs.drivers_by_spec(features, runs).collect()}
    assert len(found) == 6 and min(found.values()) >= 0
    for run in (1, 2):
        assert sum(v for (r, _), v in found.items() if r == run) == pytest.approx(1)
    assert found[1, "real_shipping_days"] > found[1, "order_month"]
    assert found[2, "shipping_mode"] > found[2, "category_name"]
    trained = jobs.train_by_spec(spark, features, runs).collect()
    assert [r.run_id for r in trained] == [1, 2] and all(r.test_rows and r.area_under_roc > 0.5 for r in trained)
