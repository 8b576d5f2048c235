"""Batch jobs that read and store order-line layers.

Each job reads its input with a declared schema, computes lazily, and stores
its output through ``orderlens.sources.storage``: a complete new copy becomes
current only when every file is in place, so a job stopped part-way leaves the
previous copy (or none) and a rerun simply writes again.

The clean job keeps no copy of the distinct lines for its audit figures
(duplicates, incomplete lines, NULLs per column): it counts over the stored lines
and over the incomplete ones, which are few.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import model
from orderlens.operators.cleaning import add_clean_columns, drop_duplicate_lines, drop_incomplete_lines, normalise_lines
from orderlens.operators.features import order_features, over_features
from orderlens.operators.quality import distinct_measures, is_incomplete
from orderlens.operators.order_table import order_table
from orderlens.operators.reports import REPORT_SQL, REPORTS, report_order
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA, FEATURE_SCHEMA
from orderlens.sources import storage
from orderlens.sources.export import read_order_export

log = logging.getLogger("orderlens.jobs")


@dataclass(frozen=True)
class CleanResult:
    """What the clean job stored and the audit figures it observed on the way."""

    location: str
    version: str
    rows_written: int
    rows_read: int
    duplicates_removed: int
    incomplete_dropped: int
    null_counts: dict[str, int] = field(default_factory=dict)


def clean_orders_job(
    spark: SparkSession,
    export_path: str,
    clean_location: str,
    rows_per_file: int = storage.DEFAULT_ROWS_PER_FILE,
    strict: bool = False,
    tag: str | None = None,
) -> CleanResult:
    """Raw export -> stored clean layer, returning the rows written and the audit figures.

    Only complete lines are deduplicated for the write.  The incomplete ones are
    found by a second scan, whose shuffle holds nothing else.
    """
    raw = read_order_export(spark, export_path)
    lines = normalise_lines(raw, strict)
    written = storage.write_dataset(
        add_clean_columns(drop_duplicate_lines(drop_incomplete_lines(lines))), clean_location, rows_per_file=rows_per_file, tag=tag
    )
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(f"{clean_location.rstrip('/')}/{written.version}").select(*CANONICAL_COLUMNS)
    incomplete = drop_duplicate_lines(lines.where(is_incomplete()))
    figures = stored.unionByName(incomplete).agg(*distinct_measures()).first().asDict()
    rows_read = raw.count()
    result = CleanResult(
        location=clean_location,
        version=written.version,
        rows_written=written.rows_written,
        rows_read=rows_read,
        duplicates_removed=rows_read - int(figures["rows_after"]),
        incomplete_dropped=int(figures["incomplete"]),
        null_counts={c: int(figures[f"null_{c}"]) for c in CANONICAL_COLUMNS},
    )
    log.info(
        "clean layer: %d rows read, %d duplicates removed, %d incomplete dropped, %d rows written",
        result.rows_read, result.duplicates_removed, result.incomplete_dropped, result.rows_written,
    )
    log.info("NULLs before the critical drop: %s", result.null_counts)
    return result


def read_clean_layer(spark: SparkSession, clean_location: str) -> DataFrame:
    """The current stored clean layer, with its declared 21-column schema."""
    return storage.read_dataset(spark, clean_location, CLEAN_SCHEMA)


def read_feature_layer(spark: SparkSession, feature_location: str) -> DataFrame:
    """The current stored feature layer, with its declared 29-column schema."""
    return storage.read_dataset(spark, feature_location, FEATURE_SCHEMA)


def feature_orders_job(
    spark: SparkSession,
    clean_location: str,
    feature_location: str,
    rows_per_file: int = storage.DEFAULT_ROWS_PER_FILE,
    partition_by_year: bool = False,
    tag: str | None = None,
) -> storage.WriteResult:
    """Stored clean layer -> stored feature layer; fails clearly when the clean layer is missing."""
    features = order_features(read_clean_layer(spark, clean_location))
    written = storage.write_dataset(
        features,
        feature_location,
        rows_per_file=rows_per_file,
        partition_by=["order_year"] if partition_by_year else None,
        tag=tag,
    )
    log.info("feature layer: %d rows written to %s", written.rows_written, feature_location)
    return written


def publish_analytics_reports(
    spark: SparkSession, feature_location: str, report_root: str, tag: str | None = None
) -> DataFrame:
    """Compute the four reports from the stored features and store each, sorted, as one file.

    They become current together: a stopped job leaves the previous four.
    Returns one row per report: (report_name, rows_written).
    """
    features = read_feature_layer(spark, feature_location)
    # A report is a handful of rows, so one task can sort and write it.
    tables = {name: report(features).coalesce(1).sortWithinPartitions(*report_order(name)) for name, report in REPORTS.items()}
    rows = storage.write_together(tables, report_root, tag=tag)
    return spark.createDataFrame(list(rows.items()), "report_name string, rows_written bigint")


def order_table_job(spark: SparkSession, export_path: str, location: str, tag: str | None = None) -> storage.WriteResult:
    """Raw export -> stored order table, one row per order."""
    return storage.write_dataset(order_table(read_order_export(spark, export_path)), location, tag=tag)


@dataclass
class TrainingResult:
    """The fitted pipeline, and where its ``metrics`` and ``predictions`` were stored together."""

    run: model.TrainingRun
    location: str


def late_delivery_training_job(
    spark: SparkSession,
    feature_location: str,
    model_location: str,
    spec: model.ModelSpec = model.ModelSpec(),
    tag: str | None = None,
) -> TrainingResult:
    """Stored features -> fitted forest; stores one metrics row and the scored test rows as one copy.

    The fitted ``PipelineModel`` is returned so the caller can ``save`` it.
    """
    run = model.train_and_evaluate(read_feature_layer(spark, feature_location), spec)
    metrics = spark.createDataFrame([(run.accuracy, run.area_under_roc)], "accuracy double, area_under_roc double")
    tables = {"metrics": metrics.coalesce(1), "predictions": model.predictions(run.test_scored)}
    rows = storage.write_together(tables, model_location, tag=tag)
    log.info(
        "model: accuracy %.4f, area under ROC %.4f, %d test predictions stored, %d rows dropped for missing inputs",
        run.accuracy, run.area_under_roc, rows["predictions"], run.rows_dropped,
    )
    return TrainingResult(run=run, location=model_location)


def train_by_spec(spark: SparkSession, features: DataFrame, runs: DataFrame, metrics_location: str | None = None) -> DataFrame:
    """Repeat training for every model setting; one row per run with split sizes and held-out quality.

    ``runs`` is a small parameter table (one row per setting), read on the
    driver; each fit itself is distributed.  Every run's metrics row is stored
    under ``metrics_location/<run_id>`` when a location is given.
    """
    rows = []
    settings = [(row, model.spec_from_row(row)) for row in runs.orderBy("run_id").collect()]
    for _, spec in settings:
        spec.check(features.columns)
    for row, spec in settings:
        run = model.train_and_evaluate(features, spec)
        rows.append((int(row["run_id"]), run.train_rows, run.test_rows, run.accuracy, run.area_under_roc))
        if metrics_location:
            one = spark.createDataFrame([rows[-1]], RUN_METRICS_SCHEMA)
            storage.write_dataset(one.coalesce(1), f"{metrics_location.rstrip('/')}/{row['run_id']}")
    return spark.createDataFrame(rows, RUN_METRICS_SCHEMA)


def drivers_by_spec(features: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, input_name, importance`` for every input of every model setting in ``runs``."""
    settings = [(row["run_id"], model.spec_from_row(row)) for row in runs.orderBy("run_id").collect()]
    for _, spec in settings:
        spec.check(features.columns)
    found = [
        (run_id, name, share)
        for run_id, spec in settings
        for name, share in model.input_importance(model.fit_on_train_rows(features, spec), spec).items()
    ]
    return features.sparkSession.createDataFrame(found, "run_id bigint, input_name string, importance double")


# Reference SQL (DuckDB): rows each published report holds.
PUBLISHED_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS rows_written FROM ({over_features(sql)})"
    for name, sql in REPORT_SQL.items()
)

RUN_METRICS_SCHEMA = "run_id bigint, train_rows bigint, test_rows bigint, accuracy double, area_under_roc double"
