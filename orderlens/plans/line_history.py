"""The history of every order line: each version that the exports showed, and when it held.

What an export showed of a line at one time is a sighting.  Sightings are stored once
each, in an append log, and the history is worked out from all of them.  So loads may
come in any order and again: a late one can split a version that had seemed unbroken.
Each stored history is tagged with the last load that it includes.  A run that stops
between the two writes is made good by the next one, which finds the tag missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from orderlens.operators.cleaning import meet_by, normalise_lines, normalised_sql
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA
from orderlens.sources import storage

HELD = ["order_id", *CANONICAL_COLUMNS]
_HELD_FIELDS = [StructField("order_id", LongType()), *(CLEAN_SCHEMA[c] for c in CANONICAL_COLUMNS)]
SIGHTINGS_SCHEMA = StructType([StructField("order_item_id", LongType()), StructField("exported_at", TimestampNTZType()), *_HELD_FIELDS])
HISTORY_SCHEMA = StructType([
    StructField("order_item_id", LongType()), StructField("version", IntegerType()),
    StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType()),
    *_HELD_FIELDS, StructField("changed_columns", ArrayType(StringType())),
])


def line_versions(sightings: DataFrame) -> DataFrame:
    """One row per line and version: consecutive sightings that agree in every column are one version.

    NULL equals NULL and NaN equals NaN.  A value that changes and changes back
    gives three versions; the last one has no ``valid_to``.
    """
    line = Window.partitionBy("order_item_id")
    in_time = line.orderBy("exported_at")
    before = F.lag(F.struct(*HELD)).over(in_time)
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(HELD))))
    first = F.col("_before").isNull()
    versions = sightings.withColumn("_before", before).withColumn(
        "changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed)
    ).where(first | (F.size("changed_columns") > 0))
    return versions.select(
        "order_item_id",
        F.row_number().over(in_time).alias("version"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(in_time).alias("valid_to"),
        *HELD,
        "changed_columns",
    )


def load_line_history(spark: SparkSession, raw: DataFrame, table: str) -> int:
    """Add an export's new sightings and bring the history up to date; returns how many sightings were new.

    Complete and incomplete lines count alike.  Rows that agree in line and export
    time are copies; rows that lack either belong to no line's history.  One run
    at a time may write.
    """
    seen = normalise_lines(raw.dropna(subset=["order_item_id", "exported_at"]), keep=["order_item_id", "exported_at", "order_id"])
    seen = seen.withColumns({"order_id": F.col("order_id").cast("long"), "exported_at": F.col("exported_at").cast("timestamp_ntz")})
    new = meet_by(seen, "order_item_id").dropDuplicates(["order_item_id", "exported_at"])
    if storage.committed_batches(spark, f"{table}/sightings"):
        known = storage.read_append_log(spark, f"{table}/sightings", SIGHTINGS_SCHEMA).select("order_item_id", "exported_at")
        new = new.join(known, ["order_item_id", "exported_at"], "left_anti")
    stage = storage.work_location(spark, "sightings")
    new.select(*SIGHTINGS_SCHEMA.names).write.parquet(stage)
    new = spark.read.schema(SIGHTINGS_SCHEMA).parquet(stage)
    added = new.count()
    if added:
        storage.append_batch(new, f"{table}/sightings")
    loads = storage.committed_batches(spark, f"{table}/sightings")
    latest = storage.version_tag(loads[-1]) if loads else "empty"
    histories = storage.complete_copies(spark, f"{table}/history")
    if not histories or storage.version_tag(histories[-1]) != latest:
        sightings = storage.read_append_log(spark, f"{table}/sightings", SIGHTINGS_SCHEMA)
        storage.write_dataset(line_versions(sightings), f"{table}/history", tag=latest)
    return added


def read_line_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every line."""
    return storage.read_dataset(spark, f"{table}/history", HISTORY_SCHEMA)


def lines_as_of(history: DataFrame, moment: str) -> DataFrame:
    """Each line as the exports showed it at a past moment, such as ``2017-06-30 12:00``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Reference SQL (DuckDB) over a view named order_export.
LINE_HISTORY_SQL = f"""
WITH seen AS (SELECT DISTINCT * FROM ({normalised_sql(keep=["order_item_id", "exported_at", "order_id"])})),
compared AS (
  SELECT *, row_number() OVER w AS place,
    list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(HELD))}], lambda x: x IS NOT NULL) AS changed
  FROM seen WINDOW w AS (PARTITION BY order_item_id ORDER BY exported_at)),
versions AS (SELECT * FROM compared WHERE place = 1 OR len(changed) > 0)
SELECT order_item_id, CAST(row_number() OVER w AS INTEGER) AS version, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
  {", ".join(HELD)}, CASE WHEN place = 1 THEN [] ELSE changed END AS changed_columns
FROM versions WINDOW w AS (PARTITION BY order_item_id ORDER BY exported_at)
"""
