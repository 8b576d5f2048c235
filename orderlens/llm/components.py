"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources import storage


def _joined_to_smallest(pairs: DataFrame) -> DataFrame:
    """Links every neighbour of a vertex, and the vertex, to the smallest vertex around it."""
    least = pairs.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    return pairs.join(least, "v")


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); a component is named by its smallest node.

    Each round is written to the shared work folder, so a lost executor costs no
    more than the current round.  Vertices are summed before they are joined, so
    one with very many links isn't gathered in a task.
    """
    spark = links.sparkSession
    place = storage.work_location(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = _joined_to_smallest(both).where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        down = large.where("u < v").distinct()
        small = _joined_to_smallest(down)
        small = small.select(F.col("u").alias("v"), F.col("m").alias("u")).unionByName(small.select("v", F.col("m").alias("u")))
        small.where("u < v").distinct().write.parquet(f"{place}/{turn}")
        edges = spark.read.schema("v long, u long").parquet(f"{place}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, turn = now, turn + 1
    roots = edges.select("u").distinct().select(F.col("u").alias("node"), F.col("u").alias("component"))
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(roots)
