"""Removes lines that many documents share, such as menus, notices and licence headers.

Lines are counted batch by batch in a store of *runs*: tables of line hashes and
the number of documents that hold each, bucketed and sorted by hash, so that runs
join without being shuffled again.  A new batch is merge-anti-joined with the
lines that the runs already know to be common, and what is left becomes a run of
its own.  Every ``FANOUT`` runs of a level are merged into one of the next level,
so a line lies in few runs however many batches there are.

Batches are numbered from 0 and added in order.  A run's folder names the batches
that it covers; a merged run replaces those within its range once it is complete,
so a stop at any point leaves a usable store, and adding a batch again changes nothing.

Everything is a DataFrame or SQL function.

Defined cases: a missing text is one empty line; blank lines have no key and always
stay; every row is a document of its own, so a repeated row counts again; an empty
table gives an empty result; columns other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import storage

BLANKS = " \t\n\x0b\x0c\r"
FANOUT = 4
LEAST_DOCUMENTS = 10
#: Lines in more than this share of all (document, line) pairs are looked up apart; there can't be more than its inverse.
VERY_COMMON = 1 / 10_000
KEY = ["high", "low"]
RUN = "high long, low long, documents long"


def line_keys(text: Column) -> Column:
    """Every line of a text without surrounding white space, with A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def hashed(key: str) -> list[Column]:
    """Two 64-bit hashes that stand for a line; together they tell all lines of a very large corpus apart."""
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), F.col(key)).alias("low")]


def count_lines(documents: DataFrame, *by: str) -> DataFrame:
    """``high, low, documents`` (and the columns ``by``): how many documents hold each line."""
    lines = documents.select(*by, F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key")).where("key != ''")
    return lines.select(*by, *hashed("key")).groupBy(*by, *KEY).agg(F.count("*").alias("documents"))


@dataclass(frozen=True)
class LineStore:
    """Runs of counted lines in a folder.  ``buckets`` is fixed for the life of a store."""

    spark: SparkSession
    folder: str
    buckets: int
    least_documents: int = LEAST_DOCUMENTS

    def runs(self) -> dict[tuple[int, int], str]:
        """Folder of every current run by the first and last batch that it covers, in order."""
        names = storage.complete_folders(self.spark, self.folder, "run-")
        found = {tuple(map(int, name.split("-")[1:3])): name for name in names}
        return {r: name for r, name in found.items() if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in found)}

    def read(self, name: str) -> DataFrame:
        """A stored run, known to Spark as bucketed and sorted."""
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({RUN}) USING parquet "
            f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{name}'"
        )
        return self.spark.table(table)

    def write(self, lines: DataFrame, first: int, last: int) -> None:
        """Stores lines that are dealt by ``KEY`` into as many partitions as there are buckets."""
        name = uuid.uuid4().hex
        writer = lines.select(*KEY, "documents").write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", f"{self.folder}/run-{first:06d}-{last:06d}-{name}").saveAsTable(f"line_run_{name}")

    def add_batch(self, number: int, counted: DataFrame) -> None:
        """Adds the counted lines of a batch, but for those already known to be common; then merges full levels."""
        runs = self.runs()
        if not any(first <= number <= last for first, last in runs):
            counted = counted.repartition(self.buckets, *KEY)
            for name in runs.values():
                common = self.read(name).where(F.col("documents") >= self.least_documents)
                counted = counted.join(common.select(*KEY).hint("merge"), KEY, "left_anti")
            self.write(counted, number, number)
        size = FANOUT
        while (number + 1) % size == 0:
            first = number + 1 - size
            if not any(r[0] <= first and number <= r[1] for r in self.runs()):
                self.write(self.totals(first, number), first, number)
            size *= FANOUT

    def totals(self, first: int = 0, last: int | None = None) -> DataFrame:
        """``high, low, documents`` summed over the runs of these batches."""
        paths = [f"{self.folder}/{name}" for r, name in self.runs().items() if first <= r[0] and (last is None or r[1] <= last)]
        if not paths:
            return self.spark.createDataFrame([], RUN)
        lines = self.spark.read.schema(RUN).parquet(*paths)
        return lines.repartition(self.buckets, *KEY).groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def common_lines(self) -> DataFrame:
        """``high, low`` of the lines that at least ``least_documents`` documents hold."""
        return self.totals().where(F.col("documents") >= self.least_documents).select(*KEY)


def very_common_lines(counted: DataFrame) -> DataFrame:
    """``high, low`` of lines so frequent that one task shouldn't get all of their places.

    ``counted`` is by ``batch``.  A line with more than its share of all pairs has
    more than that of some batch, so there are at most 10,000 for each batch.
    """
    pairs = counted.groupBy("batch").agg(F.sum("documents").alias("pairs"))
    return counted.join(F.broadcast(pairs), "batch").where(F.col("documents") > F.col("pairs") * VERY_COMMON).select(*KEY).distinct()


def drop_lines(documents: DataFrame, common: DataFrame, very_common: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text, kept_sha256`` of every document without the lines in ``common``.

    The places of lines are joined with the common ones by hash.  Those of very
    common lines are settled before, by a broadcast of bounded size, and spread
    over all tasks.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row")
    places = documents.select(row, F.posexplode(line_keys(F.col("text"))).alias("at", "key")).where("key != ''")
    places = places.select("row", "at", *hashed("key"))
    settled = very_common.join(common.withColumn("gone", F.lit(True)), KEY, "left").select(*KEY, F.coalesce("gone", F.lit(False)).alias("gone"))
    known = places.join(F.broadcast(settled), KEY, "left")
    spread = F.when(F.col("gone").isNull(), F.col("high")).otherwise(F.xxhash64("row", "at"))
    found = known.withColumn("high", spread).join(common.withColumn("common", F.lit(True)), KEY, "left")
    dropped = found.where("coalesce(gone, common)").groupBy("row").agg(F.collect_set("at").alias("gone"))

    split = documents.select("doc_id", row, F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    joined = split.join(dropped, "row", "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = joined.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"),
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n").alias("kept_text"),
    )
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256))


def without_common_lines(documents: DataFrame, place: str, batches: int = FANOUT, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Adds all documents to a new store at ``place``, dealt into batches, and drops the lines found to be common."""
    spark = documents.sparkSession
    dealt = documents.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"))
    count_lines(dealt, "batch").write.partitionBy("batch").parquet(f"{place}/counted")
    counted = spark.read.schema("high long, low long, documents long, batch long").parquet(f"{place}/counted")
    store = LineStore(spark, f"{place}/runs", int(spark.conf.get("spark.sql.shuffle.partitions")), least_documents)
    for number in range(batches):
        store.add_batch(number, counted.where(F.col("batch") == number).drop("batch"))
    store.common_lines().write.parquet(f"{place}/common")
    common = spark.read.schema("high long, low long").parquet(f"{place}/common")
    return drop_lines(documents, common, very_common_lines(counted))
