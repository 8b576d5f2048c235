"""Stored datasets with all-or-nothing replacement, without deleting anything.

A dataset location holds one sub-folder per write, named ``v-<time>-<tag>``.
Spark's file committer writes ``_SUCCESS`` into a folder only after every
task's files are in place, so a folder with that marker is a complete copy and
a folder without it is the leftover of a stopped write.  Readers take the
newest complete copy, so a rerun replaces the dataset atomically and a stop
part-way through a write never exposes a partial one.  Nothing is removed:
earlier copies stay until an operator prunes them.

An *append log* keeps one folder per committed batch, ``batch=<version>``,
and readers take every complete batch; the incremental clean job merges one
batch per commit.  ``compact_append_log`` gathers the batches since the last
compaction into full files, which are never written again, and one file with the
rest.  Its own marker switches readers over, so they see the log before or after
a compaction, never a mix.

Listing uses Hadoop's FileSystem API, so any store Spark can write to works.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SUCCESS_MARKER = "_SUCCESS"
DEFAULT_ROWS_PER_FILE = 50_000
COPY_BYTES = 8 << 20
MOST_COPY_TASKS = 1000


class DatasetNotFoundError(FileNotFoundError):
    """No complete stored copy exists at the location."""


@dataclass(frozen=True)
class WriteResult:
    """What one committed write produced."""

    location: str
    version: str
    rows_written: int


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder: the folder named in ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, notebooks) a private
    folder is created and registered as the checkpoint folder; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, *parts: str) -> str:
    """A fresh location under the shared work folder, unique to this call."""
    return "/".join([shared_dir(spark).rstrip("/"), "orderlens", *parts, uuid.uuid4().hex[:12]])


def _filesystem(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    store, path = _filesystem(spark, location)
    return bool(store.exists(path))


def complete_folders(spark: SparkSession, location: str, prefix: str) -> list[str]:
    """Names of the completely written folders at ``location`` that start with ``prefix``, in name order."""
    store, path = _filesystem(spark, location)
    if not store.exists(path):
        return []
    children = [status.getPath() for status in store.listStatus(path) if status.isDirectory()]
    return sorted(c.getName() for c in children if c.getName().startswith(prefix) and store.exists(c.suffix("/" + SUCCESS_MARKER)))


def complete_copies(spark: SparkSession, location: str) -> list[str]:
    """Names of the complete write folders at ``location``, oldest first."""
    return complete_folders(spark, location, "v-")


def fingerprint(spark: SparkSession, location: str) -> str:
    """A short digest of every file under ``location`` (path, size, modification time).

    It changes whenever a file is added, removed or rewritten, so it can key a
    layer derived from the files.
    """
    store, path = _filesystem(spark, location)
    files = store.listFiles(path, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:20]


def version_name(tag: str | None = None) -> str:
    """A folder name that sorts by the time of its making."""
    return f"v-{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"


def version_folder(location: str, tag: str | None = None) -> str:
    """A fresh folder at ``location``, named by the time."""
    return f"{location.rstrip('/')}/{version_name(tag)}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Make a folder that was written in several steps visible to readers."""
    store, marker = _filesystem(spark, f"{folder}/{SUCCESS_MARKER}")
    store.create(marker).close()


def version_tag(version: str) -> str:
    """The tag a write folder was given (the part after its time stamp)."""
    return version.split("-", 2)[2]


def _partitioned(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Before a partitioned write, group rows by partition value so each value lands in few files.

    The ``rebalance`` hint lets adaptive execution merge small groups and split
    a value that holds too many rows, so a hot partition is written by several
    tasks instead of one.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_dataset(
    df: DataFrame,
    location: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    tag: str | None = None,
) -> WriteResult:
    """Store ``df`` as the new current copy at ``location``; files hold at most ``rows_per_file`` rows.

    The rows written are counted from the committed copy itself; for Parquet
    that reads only file footers.  An empty input still produces a complete,
    readable copy.
    """
    version = version_name(tag)
    target = f"{location.rstrip('/')}/{version}"
    writer = _partitioned(df, partition_by).write.format(fmt).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    rows = df.sparkSession.read.schema(df.schema).format(fmt).load(target).count()
    return WriteResult(location=location, version=version, rows_written=int(rows))


def write_together(
    tables: dict[str, DataFrame], location: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE, tag: str | None = None
) -> dict[str, int]:
    """Store several tables as one new copy at ``location``, each in its own sub-folder; returns rows per table.

    The copy's marker is written after the last table, so readers see all tables
    of one copy or none of it.
    """
    target, rows = f"{location.rstrip('/')}/{version_name(tag)}", {}
    for name, df in tables.items():
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{target}/{name}")
        spark = df.sparkSession
        rows[name] = spark.read.schema(df.schema).parquet(f"{target}/{name}").count()
    mark_complete(spark, target)
    return rows


def read_together(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the newest complete copy that ``write_together`` stored."""
    return spark.read.parquet(f"{current_copy(spark, location)}/{name}")


def current_copy(spark: SparkSession, location: str) -> str:
    """Path of the newest complete copy; fails naming the location when there is none."""
    versions = complete_copies(spark, location)
    if not versions:
        raise DatasetNotFoundError(f"no stored dataset at {location}")
    return f"{location.rstrip('/')}/{versions[-1]}"


def read_dataset(spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read the current copy at ``location`` with its declared schema."""
    copy = current_copy(spark, location)
    return spark.read.schema(schema).format(fmt).option("basePath", copy).load(copy).select(*schema.fieldNames())


BATCH_COLUMN = "batch"


def committed_batches(spark: SparkSession, location: str) -> list[str]:
    """Versions of the complete batches of an append log, oldest first."""
    prefix = f"{BATCH_COLUMN}="
    return [name.removeprefix(prefix) for name in complete_folders(spark, location, prefix)]


def append_batch(
    df: DataFrame,
    location: str,
    tag: str | None = None,
    partition_by: list[str] | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    fmt: str = "parquet",
    version: str | None = None,
    gathered: bool = False,
) -> WriteResult:
    """Commit ``df`` as one more batch of the append log at ``location`` (folder ``batch=<version>``).

    ``gathered`` rows already lie together by ``partition_by``, and are written without another shuffle.
    """
    version = version or version_name(tag)
    if any(done > version for done in compactions(df.sparkSession, location)):
        raise RuntimeError(f"this machine's clock is behind the last compaction of {location}, which would hide the batch")
    target = f"{location.rstrip('/')}/{BATCH_COLUMN}={version}"
    writer = (df if gathered else _partitioned(df, partition_by)).write.format(fmt).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    rows = df.sparkSession.read.schema(df.schema).format(fmt).load(target).count()
    return WriteResult(location=location, version=version, rows_written=int(rows))


def read_append_log(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet", versions: list[str] | None = None
) -> DataFrame:
    """Union of every complete batch at ``location``, read as one table; empty (with the schema) when none.

    ``versions`` limits it to some batches that aren't compacted yet.

    The batch folder is a partition column, so batches left by a stopped write
    are pruned by a partition filter, and filters on the other partition
    columns prune as usual.
    """
    if versions is None:
        parts = log_parts(spark, location)
    else:
        parts = LogParts(batches=[b for b in committed_batches(spark, location) if b in versions])
    return _read_parts(spark, location, schema, parts, fmt, schema.fieldNames())


COMPACTED = "_compacted"  # Spark's readers skip folders named like this, so the batches can be read beside it


@dataclass(frozen=True)
class LogParts:
    """What a reader of an append log opens: compacted folders, the last compaction's rest, and later batches."""

    full: list[str] = field(default_factory=list)
    rest: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)


def compactions(spark: SparkSession, location: str) -> list[str]:
    """Versions of the complete compactions of an append log, oldest first."""
    return complete_copies(spark, f"{location}/{COMPACTED}")


def log_parts(spark: SparkSession, location: str) -> LogParts:
    """The parts that make up the log now, without those a compaction has replaced."""
    done, batches = compactions(spark, location), committed_batches(spark, location)
    if not done:
        return LogParts(batches=batches)
    full = [f"{location}/{COMPACTED}/{version}/full=true" for version in done]
    rest = f"{location}/{COMPACTED}/{done[-1]}/full=false"
    return LogParts(
        [f for f in full if exists(spark, f)], [rest] if exists(spark, rest) else [], [b for b in batches if b > done[-1]]
    )


def _read_parts(spark: SparkSession, location: str, schema: StructType, parts: LogParts, fmt: str, columns: list) -> DataFrame:
    """``columns`` of these parts of a log as one table; they may name file metadata."""
    tables = []
    if parts.full or parts.rest:
        tables.append(spark.read.schema(schema).format(fmt).load([*parts.full, *parts.rest]).select(*columns))
    if parts.batches:
        full = StructType(schema.fields + [StructField(BATCH_COLUMN, StringType(), True)])
        table = spark.read.schema(full).format(fmt).option("basePath", location).load(location)
        tables.append(table.filter(F.col(BATCH_COLUMN).isin(parts.batches)).select(*columns))
    if not tables:
        return spark.createDataFrame([], schema)
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def compact_append_log(
    spark: SparkSession, location: str, schema: StructType, rows_per_file: int = DEFAULT_ROWS_PER_FILE, tag: str | None = None
) -> list[str]:
    """Gather the batches since the last compaction into as few files as the cap allows.

    Only they and the last compaction's rest are read and written; full files
    stay as they are, so the cost follows the new rows, not the log.  Returns the
    folders that new readers no longer open; without new batches, nothing
    happens.  One writer at a time may work on a log.
    """
    parts = log_parts(spark, location)
    if not parts.batches:
        return []
    opened = LogParts(rest=parts.rest, batches=parts.batches)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    rows = _read_parts(spark, location, schema, opened, "parquet", [*schema.fieldNames(), *place])
    # A row per file, as the driver lists them anyway.
    sizes = sorted(tuple(r) for r in rows.groupBy("_file").count().collect())
    ends = list(accumulate(count for _, count in sizes))
    total = ends[-1] if ends else 0
    starts = [(name, end - count) for (name, count), end in zip(sizes, ends, strict=True)]
    starts = spark.createDataFrame(starts, "_file string, _before long")
    number = F.expr(f"(_before + _row) div {rows_per_file}")
    gathered = rows.join(starts, "_file").withColumn("_number", number).withColumn("full", number < total // rows_per_file)
    # All rows of a number meet in one task, so each task writes whole files.
    (
        gathered.repartition(total // rows_per_file + 1, "_number").select(*schema.fieldNames(), "full")
        .write.partitionBy("full").option("maxRecordsPerFile", rows_per_file)
        .parquet(f"{location}/{COMPACTED}/{version_name(tag)}")
    )
    return [*parts.rest, *(f"{location}/{BATCH_COLUMN}={b}" for b in parts.batches)]


def log_size(spark: SparkSession, location: str, schema: StructType, parts: LogParts | None = None) -> tuple[int, int]:
    """Rows of an append log, or of some of its parts, and the files with rows that a reader opens."""
    files = _read_parts(spark, location, schema, parts or log_parts(spark, location), "parquet", ["_metadata.file_path"])
    if files.columns != ["file_path"]:  # an empty log has no files
        return 0, 0
    return tuple(files.agg(F.count("*"), F.count_distinct("file_path")).first())


def remove_own_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders; callers pass only those that they wrote themselves in the same run."""
    for folder in folders:
        store, path = _filesystem(spark, folder)
        store.delete(path, True)


def _arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a location that Spark lists, and the path there."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}")


def open_file(location: str) -> pa.NativeFile:
    """A file's bytes as a stream, for use in tasks; unpacks files named like ``.gz``."""
    store, path = _arrow_path(location)
    return store.open_input_stream(path)


def copy_files(spark: SparkSession, targets: dict[str, str]) -> int:
    """Copy files byte by byte, each from its key to its value; tasks copy them side by side.  Returns their number.

    A file gets its name only when it is whole, so a task that is retried or runs
    twice leaves no torn copy.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*(batch[c].to_pylist() for c in ("source", "target")), strict=True):
                (here, path), (there, name) = _arrow_path(source), _arrow_path(target)
                there.create_dir(name.rsplit("/", 1)[0], recursive=True)
                part = f"{name}.{uuid.uuid4().hex}.part"
                with here.open_input_stream(path, compression=None) as read, there.open_output_stream(part, compression=None) as write:
                    while data := read.read(COPY_BYTES):
                        write.write(data)
                there.move(part, name)
            yield batch.select(["target"])

    if not targets:
        return 0
    files = spark.createDataFrame(list(targets.items()), "source string, target string")
    return files.repartition(min(len(targets), MOST_COPY_TASKS)).mapInArrow(copy, "target string").count()


def rows_per_file(spark: SparkSession, copy: str, fmt: str = "parquet") -> DataFrame:
    """Row count of every data file in a stored copy (file path, rows)."""
    return (
        spark.read.format(fmt)
        .load(copy)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
