"""One spelling for every country, city, category, mode and status.

Two values are the same name if they are a canonical caseless match, as Unicode defines
it, without the white space at their ends.  The spelling that most rows have wins.
"""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.operators.cleaning import add_clean_columns
from orderlens.schema import CANONICAL_COLUMNS, CLEAN_SCHEMA, TEXT_COLUMNS
from orderlens.sources import storage

SPELLINGS_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("value", StringType()),
    StructField("lines", LongType()), StructField("preferred", StringType()),
])
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


@F.pandas_udf(StringType())
def caseless(names: pd.Series) -> pd.Series:
    """The same text for all names that differ only in case or in composed or decomposed form."""
    return names.map(lambda name: normalize("NFD", normalize("NFD", name).casefold()))


def spelling_map(clean: DataFrame) -> DataFrame:
    """Each text column's distinct values, their rows, and the preferred spelling of their name.

    Ties go to the smallest spelling by code point.  NULL is no name; values of
    white space only are one, spelled ''.  Rows are counted per value first, so
    only distinct values are folded and compared.
    """
    values = clean.select(*TEXT_COLUMNS).unpivot([], TEXT_COLUMNS, "column_name", "value").where("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("lines"))
    named = counts.withColumn("spelling", F.regexp_replace("value", OUTER_SPACE, "")).withColumn("name", caseless("spelling"))
    spellings = named.groupBy("column_name", "name", "spelling").agg(F.sum("lines").alias("n"))
    best = spellings.groupBy("column_name", "name").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("preferred"))
    return named.join(best, ["column_name", "name"]).select(*SPELLINGS_SCHEMA.names)


def with_preferred_names(clean: DataFrame, spellings: DataFrame) -> DataFrame:
    """The clean lines in preferred spellings; lines that become equal count once.

    Only values that change are looked up; all others stay as they are.
    """
    changes = spellings.where("value <> preferred")
    lines = clean.select(*CANONICAL_COLUMNS)
    for column in TEXT_COLUMNS:
        own = changes.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("preferred").alias("_new"))
        lines = lines.join(own, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return add_clean_columns(lines.select(*CANONICAL_COLUMNS).distinct())


def harmonise_names(spark: SparkSession, clean: DataFrame, spellings_location: str, layer_location: str) -> None:
    """Store the spelling map, and beside the clean layer a harmonised one made with the stored map."""
    storage.write_dataset(spelling_map(clean), spellings_location)
    storage.write_dataset(with_preferred_names(clean, read_spellings(spark, spellings_location)), layer_location)


def read_spellings(spark: SparkSession, location: str) -> DataFrame:
    return storage.read_dataset(spark, location, SPELLINGS_SCHEMA)


def read_harmonised(spark: SparkSession, location: str) -> DataFrame:
    return storage.read_dataset(spark, location, CLEAN_SCHEMA)
