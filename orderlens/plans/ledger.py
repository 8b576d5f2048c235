"""Merge the export into a stored clean layer load by load, and keep a ledger of what each load added.

A load is half a calendar day of export rows: load 1 before noon, load 2 the rest.
The layer and its ledger are append logs with equal version names.  The ledger's
batch is written last, and readers take only layer batches that the ledger has too.
So rows and ledger become visible together, and a run that stops half-way leaves
nothing to undo: the next run merges the same loads again.

Which loads are still to be merged is read from the ledger, not from a date.  A load
that arrives after later ones is merged as well, and one that was merged is never
merged twice.  One run may take any number of loads with the same result, because
each line remembers the first load that brought it.  One run at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from orderlens.operators.cleaning import COMPLETE_SQL, add_clean_columns, meet_by_line, normalise_lines, normalised_sql
from orderlens.plans.incremental import MONTH_COLUMNS, unseen_lines
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA, CRITICAL_COLUMNS
from orderlens.sources import storage

LOAD = ["export_day", "load_no"]
COUNTS = ["rows_read", "complete_lines", "lines_added", "lines_known"]
LEDGER_SCHEMA = StructType([
    StructField("export_day", DateType()), StructField("load_no", IntegerType()), *(StructField(c, LongType()) for c in COUNTS)
])
LAYER_SCHEMA = StructType([*CLEAN_SCHEMA.fields, *(StructField(c, IntegerType()) for c in MONTH_COLUMNS)])


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """A row per merged load: rows read, distinct complete lines, and how many of them were new or known."""
    return storage.read_append_log(spark, f"{table}/ledger", LEDGER_SCHEMA)


def _layer(spark: SparkSession, table: str) -> DataFrame:
    versions = storage.committed_batches(spark, f"{table}/ledger")
    return storage.read_append_log(spark, f"{table}/orders_clean", LAYER_SCHEMA, versions=versions)


def read_layer(spark: SparkSession, table: str) -> DataFrame:
    """The clean lines of all merged loads."""
    return _layer(spark, table).select(*CLEAN_SCHEMA.fieldNames())


def with_load(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "export_day": F.to_date("exported_at"), "load_no": F.when(F.hour("exported_at") < 12, 1).otherwise(2)
    })


def pending_loads(spark: SparkSession, raw: DataFrame, table: str) -> list[tuple]:
    """The export's loads that the ledger lacks, in time order: at most two a calendar day."""
    loads = with_load(raw.select("exported_at").where("exported_at IS NOT NULL")).select(*LOAD).distinct()
    return sorted(tuple(r) for r in loads.join(read_ledger(spark, table), LOAD, "left_anti").collect())


def merge_loads(spark: SparkSession, raw: DataFrame, table: str, most: int | None = None) -> int:
    """Merge the first ``most`` pending loads (all by default) in one commit; returns how many were merged.

    Rows without an export time belong to no load and fail the merge.
    """
    if not raw.where("exported_at IS NULL").isEmpty():
        raise ValueError("export rows without exported_at belong to no load")
    loads = pending_loads(spark, raw, table)[:most]
    if not loads:
        return 0
    first, last = loads[0][0], loads[-1][0]
    days = (F.col("exported_at") >= F.lit(first).cast("timestamp_ntz")) & (
        F.col("exported_at") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")
    )
    chosen = F.broadcast(spark.createDataFrame(loads, "export_day date, load_no int"))
    lines = normalise_lines(with_load(raw.where(days)).join(chosen, LOAD, "left_semi"), keep=LOAD)
    counted = meet_by_line(lines).groupBy(*LOAD, *CANONICAL_COLUMNS).agg(F.count("*").alias("copies"))
    stage = storage.work_location(spark, "ledger_loads")
    counted.write.parquet(stage)
    counted = spark.read.schema(counted.schema).parquet(stage)

    complete = counted.dropna(how="any", subset=CRITICAL_COLUMNS)
    fresh = f"{stage}_fresh"
    new = unseen_lines(counted, _layer(spark, table), LOAD)
    new.write.parquet(fresh)
    new = spark.read.schema(new.schema).parquet(fresh)

    version = storage.version_name()
    layer = add_clean_columns(new).select(*LAYER_SCHEMA.fieldNames())
    storage.append_batch(layer, f"{table}/orders_clean", partition_by=MONTH_COLUMNS, version=version)
    added = new.groupBy(*LOAD).agg(F.count("*").alias("lines_added"))
    read = counted.groupBy(*LOAD).agg(F.sum("copies").alias("rows_read"))
    usable = complete.groupBy(*LOAD).agg(F.count("*").alias("complete_lines"))
    ledger = read.join(usable, LOAD, "left").join(added, LOAD, "left").fillna(0, ["complete_lines", "lines_added"])
    ledger = ledger.withColumn("lines_known", F.col("complete_lines") - F.col("lines_added"))
    storage.append_batch(ledger.select(*LEDGER_SCHEMA.fieldNames()).coalesce(1), f"{table}/ledger", version=version)
    return len(loads)


# Reference SQL (DuckDB) for the ledger of the whole export.
MERGE_LEDGER_SQL = f"""
WITH typed AS (SELECT CAST(exported_at AS DATE) AS export_day, CASE WHEN hour(exported_at) < 12 THEN 1 ELSE 2 END AS load_no,
                      * EXCLUDE (exported_at) FROM ({normalised_sql(keep=["exported_at"])})),
complete AS (SELECT DISTINCT * FROM typed WHERE {COMPLETE_SQL}),
placed AS (SELECT export_day, load_no, row_number() OVER (PARTITION BY {", ".join(CANONICAL_COLUMNS)} ORDER BY export_day, load_no) AS place
           FROM complete),
lines AS (SELECT export_day, load_no, count(*) AS complete_lines, count(*) FILTER (place = 1) AS lines_added FROM placed GROUP BY ALL)
SELECT export_day, load_no, rows_read, coalesce(complete_lines, 0) AS complete_lines, coalesce(lines_added, 0) AS lines_added,
  coalesce(complete_lines - lines_added, 0) AS lines_known
FROM (SELECT export_day, load_no, count(*) AS rows_read FROM typed GROUP BY ALL) LEFT JOIN lines USING (export_day, load_no)
"""
