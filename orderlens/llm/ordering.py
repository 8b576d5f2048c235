"""Documents beside their successors, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranges_with_successors(documents: DataFrame, key: str, parts: int) -> DataFrame:
    """Cuts the table into ranges of ``key``, each followed by the first row of the next range.

    Adds ``slot``, and ``guard``: true for the row lent from the next range (after
    the last, from the first).  Partitions hold whole slots sorted by slot, guard
    and key, so each row's successor is the row after it.  Only one boundary per
    range passes through the driver.
    """
    cuts = sorted(set(documents.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts)))
    slot = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    placed = documents.withColumn("slot", slot)
    ring = Window.orderBy("slot")  # one row per range
    firsts = placed.groupBy("slot").agg(F.min(key).alias(key))
    lent = firsts.select(key, F.coalesce(F.lag("slot").over(ring), F.max("slot").over(Window.partitionBy())).alias("lent_to"))
    both = placed.join(F.broadcast(lent), key, "left").withColumn(
        "at",
        F.explode(F.when(F.col("lent_to").isNull(), F.array(F.struct("slot", F.lit(False).alias("guard"))))
                  .otherwise(F.array(F.struct("slot", F.lit(False).alias("guard")),
                                     F.struct(F.col("lent_to").alias("slot"), F.lit(True).alias("guard"))))),
    )
    return (
        both.drop("slot", "lent_to").select("*", "at.slot", "at.guard").drop("at")
        .repartition(parts, "slot").sortWithinPartitions("slot", "guard", key)
    )
