"""Structured Streaming jobs over the export as it arrives.

The export lands as files in a folder; each job reads it with the declared
export schema and keeps its result current.

* ``start_clean_stream`` merges each micro-batch into a stored clean table.  A
  line may be re-sent hundreds of days later, so no line can ever be forgotten;
  the table itself is the memory.  Each micro-batch is compared with the stored
  lines of the order months it touches, and the query keeps no state of its own,
  however long it runs.
* ``start_report_stream`` keeps one of the four reports current.  It merges lines
  in the same way, adds up the new ones only, and stores the whole, small, sorted
  report as a new complete copy.  A month stays open for lines exported long
  after their order.

A micro-batch that is repeated after a stop finds its lines stored and adds nothing.
Every ``COMPACT_EVERY`` micro-batches the table is compacted; the folders that this
replaces stay until you prune them, and take no more room than the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans import editions, incremental
from orderlens.plans.compaction import compact_clean_layer
from orderlens.schema import EXPORT_SCHEMA
from orderlens.sources import storage


def read_export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The export folder as a stream of raw rows with the declared export schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


COMPACT_EVERY = 100


def _merge(batch: DataFrame, epoch: int, table: str) -> None:
    """Merge a micro-batch of raw rows into the clean table."""
    incremental.merge_rows(batch.sparkSession, batch, table, f"epoch{epoch}")
    if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_clean_layer(batch.sparkSession, table)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_clean_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add each newly seen clean line to the table at ``table``."""
    raw = read_export_stream(spark, landing, max_files_per_trigger)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, epoch: _merge(batch, epoch, table))
    return _trigger(writer, available_now, processing_time).start()


def read_clean_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed clean table: the lines of all finished micro-batches."""
    return incremental.read_merged_table(spark, table)


def start_report_stream(
    spark: SparkSession,
    report_name: str,
    landing: str,
    report_location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep one of the four reports current over the distinct clean lines of the stream.

    The lines and their sums are stored in ``report_location`` too, under ``merged``.
    """
    merged = f"{report_location}/merged"

    def store(batch: DataFrame, epoch: int) -> None:
        _merge(batch, epoch, f"{merged}/lines")
        editions.add_missing_sums(batch.sparkSession, merged)
        report = editions.report_from_sums(editions.read_sums(batch.sparkSession, merged), report_name)
        storage.write_dataset(report, report_location, tag=f"epoch{epoch}")

    raw = read_export_stream(spark, landing, max_files_per_trigger)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, available_now, processing_time).start()
