"""Ready-to-run queries over a folder of source tables.

Every function here takes a ``SparkSession`` and the folder that holds the
source tables (``order_export.parquet``, ``dashboard_requests.parquet``,
``model_runs.parquet``) and returns a lazy DataFrame.  Queries that store
layers write them under the session's shared work folder
(``spark.checkpoint.dir``), each call in a fresh location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_order_time
from orderlens.operators import cleaning, customers, dashboard, drift, model, promises, quality, reports, requests, trends
from orderlens.operators.cleaning import clean_orders
from orderlens.plans import compaction, editions, harmonise, incremental, jobs, ledger, line_history, refresh, scoring
from orderlens.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from orderlens.sources import storage
from orderlens.sources.export import read_order_export as read_export


def export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export as delivered, with its declared column types."""
    return read_export(spark, f"{source_dir.rstrip('/')}/order_export.parquet")


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines computed from the export."""
    return clean_orders(export_rows(spark, source_dir))


def feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature layer of the export, built by the clean and feature jobs on first use.

    Reports, dashboard panels and the model read features the way a
    deployment does: from the stored layer, not by re-cleaning the export for
    every query.  The layer is keyed by a fingerprint of the export's files,
    so a changed export builds a new layer; it lives in the session's shared
    work folder.
    """
    return jobs.read_feature_layer(spark, feature_layer(spark, source_dir))


def feature_layer(spark: SparkSession, source_dir: str) -> str:
    """Location of the stored feature layer for the export's current files, building it if absent."""
    export = f"{source_dir.rstrip('/')}/order_export.parquet"
    root = f"{storage.shared_dir(spark).rstrip('/')}/orderlens/feature_layers/{storage.fingerprint(spark, export)}"
    if not storage.complete_copies(spark, f"{root}/features"):
        jobs.clean_orders_job(spark, export, f"{root}/orders_clean")
        jobs.feature_orders_job(spark, f"{root}/orders_clean", f"{root}/features")
    return f"{root}/features"


# --- clean stage, step by step ----------------------------------------------

ROW_IDS = ["order_item_id", "exported_at"]


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 analysis fields of every export row, under canonical names, values unchanged."""
    return cleaning.conform_columns(export_rows(spark, source_dir))


def trim_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids and the ten text fields with surrounding spaces removed."""
    raw = export_rows(spark, source_dir).select(*ROW_IDS, *TEXT_COLUMNS)
    return cleaning.trim_text_columns(raw)


def cast_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids and the seven numeric fields typed; text that is not a plain number is NULL."""
    conformed = cleaning.conform_columns(export_rows(spark, source_dir), keep=ROW_IDS)
    return cleaning.cast_numeric_columns(conformed.select(*ROW_IDS, *NUMERIC_COLUMNS))


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids, the order-time text and its wall-clock timestamp (NULL when it does not fit)."""
    raw = export_rows(spark, source_dir)
    return raw.select(
        *ROW_IDS,
        F.col("order_date_dateorders").alias("order_date_text"),
        parse_order_time("order_date_dateorders").alias("order_date"),
    )


def drop_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct normalised line."""
    lines = cleaning.normalise_lines(export_rows(spark, source_dir))
    return cleaning.drop_duplicate_lines(lines)


def drop_incomplete_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised lines with all six critical values present, repeats kept."""
    lines = cleaning.normalise_lines(export_rows(spark, source_dir))
    return cleaning.drop_incomplete_lines(lines)


# --- reports -----------------------------------------------------------------


def orders_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, order value, mean delay and late rate per destination country."""
    return reports.orders_by_country(feature_rows(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, sales and mean margin per category."""
    return reports.sales_by_category(feature_rows(spark, source_dir))


def delivery_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, mean delay and late rate per delivery status and shipping mode."""
    return reports.delivery_by_mode(feature_rows(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, sales and loss-line share per order month."""
    return reports.monthly_sales(feature_rows(spark, source_dir))


# --- dashboard, default page (no filter) ------------------------------------

# The example selection used by ``select_orders``: two destination countries
# (the second in composed Unicode form) in two order years.
EXAMPLE_COUNTRIES = ["Valdoria", "M\u00e9ridia"]
EXAMPLE_YEARS = [2016, 2017]


def select_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows of an example selection: two countries in two order years."""
    return dashboard.select_orders(feature_rows(spark, source_dir), EXAMPLE_COUNTRIES, [], EXAMPLE_YEARS)


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the unfiltered dashboard page."""
    return dashboard.kpi_totals(feature_rows(spark, source_dir))


def country_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct destination countries of the unfiltered page."""
    return dashboard.country_count(feature_rows(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest sales."""
    return dashboard.top_categories(feature_rows(spark, source_dir))


def delivery_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per delivery status."""
    return dashboard.delivery_status_mix(feature_rows(spark, source_dir))


def country_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve countries with the most order lines, with sales and late rate."""
    return dashboard.country_performance(feature_rows(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and sales per order month."""
    return dashboard.monthly_trend(feature_rows(spark, source_dir))


def risk_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and mean delay per shipping mode, riskiest first."""
    return dashboard.risk_by_mode(feature_rows(spark, source_dir))


def top_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 order lines with the highest sales."""
    return dashboard.top_order_lines(feature_rows(spark, source_dir))


def dashboard_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's filter choices: countries, categories and years."""
    return dashboard.filter_options(feature_rows(spark, source_dir))


# --- dashboard, every stored request at once --------------------------------


def dashboard_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's stored filter selections."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/dashboard_requests.parquet")


def _per_request(spark: SparkSession, source_dir: str, panel) -> DataFrame:
    return requests.once_per_selection(panel, feature_rows(spark, source_dir), dashboard_requests(spark, source_dir))


def dashboard_kpis_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures and country count for every stored selection."""
    return _per_request(spark, source_dir, requests.kpis_per_request)


def top_categories_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored selection's ten best-selling categories."""
    return _per_request(spark, source_dir, requests.top_categories_per_request)


def delivery_status_mix_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per delivery status within each stored selection."""
    return _per_request(spark, source_dir, requests.delivery_status_mix_per_request)


def country_performance_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored selection's twelve busiest countries."""
    return _per_request(spark, source_dir, requests.country_performance_per_request)


def monthly_trend_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and sales per month within each stored selection."""
    return _per_request(spark, source_dir, requests.monthly_trend_per_request)


def risk_by_mode_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate and mean delay per shipping mode within each stored selection."""
    return _per_request(spark, source_dir, requests.risk_by_mode_per_request)


def top_order_lines_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored selection's 25 highest-sales order lines."""
    return _per_request(spark, source_dir, requests.top_order_lines_per_request)


# --- audits and profiles ------------------------------------------------------


def profile_raw_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per export column with row and column counts; prints a five-row preview."""
    profile = quality.dataset_profile(export_rows(spark, source_dir))
    profile.preview.show(5, truncate=40, vertical=True)
    return profile.summary


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after whole-line deduplication of the normalised export."""
    return quality.duplicate_audit(cleaning.normalise_lines(export_rows(spark, source_dir)))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per canonical column of the distinct normalised lines."""
    distinct = cleaning.drop_duplicate_lines(cleaning.normalise_lines(export_rows(spark, source_dir)))
    return quality.null_profile(distinct)


def clean_audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, duplicates removed, incomplete lines dropped and rows kept by the clean stage."""
    return quality.clean_audit_counts(cleaning.normalise_lines(export_rows(spark, source_dir)))


def export_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, how many export rows arrived more than 20 days after the order."""
    return quality.export_lag_profile(export_rows(spark, source_dir))


def status_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines re-sent with a different order status, counted per (first, last) status."""
    return quality.status_change_audit(export_rows(spark, source_dir))


def malformed_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rows, stored as their own dataset and read back from it."""
    report = quality.malformed_values(export_rows(spark, source_dir))
    location = storage.work_location(spark, "quarantine")
    storage.write_dataset(report, location)
    return storage.read_dataset(spark, location, report.schema)


# --- stored layers ------------------------------------------------------------


def read_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export with its declared column types."""
    return export_rows(spark, source_dir)


def _stored_clean(spark: SparkSession, source_dir: str) -> str:
    location = storage.work_location(spark, "orders_clean")
    jobs.clean_orders_job(spark, f"{source_dir.rstrip('/')}/order_export.parquet", location)
    return location


def _stored_features(spark: SparkSession, source_dir: str) -> str:
    location = storage.work_location(spark, "features")
    jobs.feature_orders_job(spark, _stored_clean(spark, source_dir), location)
    return location


def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the clean job and return the stored clean layer."""
    return jobs.read_clean_layer(spark, _stored_clean(spark, source_dir))


def read_stored_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean layer after a store and read-back with its declared schema."""
    return jobs.read_clean_layer(spark, _stored_clean(spark, source_dir))


def feature_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the clean and feature jobs and return the stored feature layer."""
    return jobs.read_feature_layer(spark, _stored_features(spark, source_dir))


def write_capped_dataset(spark: SparkSession, source_dir: str, rows_per_file: int = storage.DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Rows written and the fullest file's rows when storing the features with a per-file cap."""
    location = storage.work_location(spark, "features_capped")
    written = storage.write_dataset(feature_rows(spark, source_dir), location, rows_per_file=rows_per_file)
    per_file = storage.rows_per_file(spark, f"{location}/{written.version}")
    return per_file.agg(F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("max_rows_per_file")).select(
        F.lit(written.rows_written).cast("bigint").alias("rows_written"), "max_rows_per_file"
    )


def features_partitioned_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per order year after storing the features partitioned by year and reading them back."""
    location = storage.work_location(spark, "features_by_year")
    storage.write_dataset(feature_rows(spark, source_dir), location, partition_by=["order_year"])
    stored = jobs.read_feature_layer(spark, location)
    return stored.groupBy("order_year").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def profile_feature_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per feature-layer column with row and column counts; prints a five-row preview."""
    profile = quality.dataset_profile(feature_rows(spark, source_dir))
    profile.preview.show(5, truncate=40, vertical=True)
    return profile.summary


def publish_analytics_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four reports, each sorted in one file; returns rows written per report."""
    return jobs.publish_analytics_reports(spark, feature_layer(spark, source_dir), storage.work_location(spark, "analytics"))


# --- late-delivery model ------------------------------------------------------


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows: feature rows with a double label and every model input present."""
    return model.training_table(feature_rows(spark, source_dir))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows with their seeded, partitioning-independent train/test assignment."""
    return model.assign_split(model.training_table(feature_rows(spark, source_dir)))


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index of every categorical model input value, by descending frequency."""
    return model.category_index(model.training_table(feature_rows(spark, source_dir)))


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model row's canonical columns and its unscaled feature vector as an array."""
    return model.assemble_features(model.training_table(feature_rows(spark, source_dir)))


def _training(spark: SparkSession, source_dir: str) -> jobs.TrainingResult:
    return jobs.late_delivery_training_job(spark, feature_layer(spark, source_dir), storage.work_location(spark, "model"))


def late_delivery_training_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, evaluate and store; returns the stored metrics row."""
    result = _training(spark, source_dir)
    return storage.read_together(spark, result.location, "metrics")


def late_delivery_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, evaluate and store; returns the stored test predictions."""
    result = _training(spark, source_dir)
    return storage.read_together(spark, result.location, "predictions")


def train_late_delivery_by_spec(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sizes and held-out quality for every stored model setting."""
    runs = spark.read.parquet(f"{source_dir.rstrip('/')}/model_runs.parquet")
    features = feature_rows(spark, source_dir)
    return jobs.train_by_spec(spark, features, runs, storage.work_location(spark, "model_runs"))


def late_delivery_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each input drives the late-delivery forest, for every stored model setting."""
    runs = spark.read.parquet(f"{source_dir.rstrip('/')}/model_runs.parquet")
    return jobs.drivers_by_spec(feature_rows(spark, source_dir), runs)


def score_new_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery probability of every order line since 2018, from a model of the earlier ones."""
    work = storage.work_location(spark, "score_new_orders")
    features = feature_rows(spark, source_dir)
    scoring.train_late_risk(features, f"{work}/model")
    return scoring.score_new_orders(features, f"{work}/model", f"{work}/scored")


def snapshot_for_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight panels of an example selection as one table, a row per panel row."""
    return requests.snapshot_table(feature_rows(spark, source_dir), **dashboard.EXAMPLE_SELECTION)


def order_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order table, one row per order from the latest export of its lines, and read it back."""
    location = storage.work_location(spark, "order_table")
    jobs.order_table_job(spark, f"{source_dir.rstrip('/')}/order_export.parquet", location)
    return spark.read.parquet(storage.current_copy(spark, location))


def dashboard_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight panels for every stored request, in long form."""
    return _per_request(spark, source_dir, requests.snapshot_per_request)


# --- restartable and incremental runs ---------------------------------------


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole stored chain under one tag; returns rows per stored dataset."""
    root = storage.work_location(spark, "nightly")
    return refresh.nightly_refresh(spark, f"{source_dir.rstrip('/')}/order_export.parquet", root, tag="nightly")


def incremental_clean_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean layer built by merging the export day by day into a stored table."""
    table = storage.work_location(spark, "incremental_clean")
    incremental.merge_export_by_day(spark, export_rows(spark, source_dir), table)
    return incremental.read_merged_table(spark, table)


def merge_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each half-day load of the export added to the stored clean layer."""
    table = storage.work_location(spark, "merge_ledger")
    ledger.merge_loads(spark, export_rows(spark, source_dir), table)
    return ledger.read_ledger(spark, table)


def compact_clean_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and files of the merged clean layer after each export month's compaction."""
    table = storage.work_location(spark, "compacted_clean")
    sizes = compaction.merge_and_compact_by_month(spark, export_rows(spark, source_dir), table)
    return spark.createDataFrame(sizes, "export_year int, export_month int, lines bigint, files bigint")


def report_editions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four reports as they stood at the end of each export month."""
    root = storage.work_location(spark, "report_editions")
    editions.publish_editions(spark, export_rows(spark, source_dir), root)
    return editions.read_editions(spark, root)


def line_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that the exports showed of every order line, and when it held."""
    table = storage.work_location(spark, "line_history")
    line_history.load_line_history(spark, export_rows(spark, source_dir), table)
    return line_history.read_line_history(spark, table)


def harmonise_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean layer in one spelling per name; returns the spelling map."""
    root = storage.work_location(spark, "harmonised")
    jobs.clean_orders_job(spark, f"{source_dir.rstrip('/')}/order_export.parquet", f"{root}/orders_clean")
    clean = jobs.read_clean_layer(spark, f"{root}/orders_clean")
    harmonise.harmonise_names(spark, clean, f"{root}/spellings", f"{root}/orders_harmonised")
    return harmonise.read_spellings(spark, f"{root}/spellings")


# --- trends -------------------------------------------------------------------


def late_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery rate per sales market and order region."""
    return trends.late_rate_by_region(export_rows(spark, source_dir))


def late_rate_trailing_28_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each destination country's late-delivery rate over the 28 days up to each order day."""
    return trends.trailing_late_rate(feature_rows(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who order again, per month of first order and months since."""
    return trends.customer_retention(export_rows(spark, source_dir))


def customer_sales_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer by sales, with the share of all sales that it and all larger ones bring."""
    return customers.sales_concentration(export_rows(spark, source_dir))


def delivery_promise_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days within which 95% of the lines arrive, per destination country and shipping mode."""
    return promises.delivery_promise_days(feature_rows(spark, source_dir))


def model_input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each model input has moved, per order month, from the rows before 2018."""
    return drift.input_drift(feature_rows(spark, source_dir))
