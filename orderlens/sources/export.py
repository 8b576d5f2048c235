"""Readers for the raw order export: Parquet tables and native CSV files.

Both readers declare their columns instead of inferring them: inference costs
an extra pass over the data and guesses types the clean stage must control.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from io import TextIOWrapper

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import MissingFieldError, require_fields
from orderlens.schema import EXPORT_SCHEMA, EXPORT_TO_CANONICAL
from orderlens.sources.storage import open_file


def read_order_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export with its declared column types, values unchanged.

    The file's own columns are checked against the 18 fields the clean stage
    needs; a missing one fails with an error naming it.  Declared columns come
    first, typed as declared, and any extra columns are carried through.
    """
    found = spark.read.format(fmt).load(path)
    require_fields(found, EXPORT_TO_CANONICAL, what=f"order export at {path}")
    declared = [f for f in EXPORT_SCHEMA.fields if f.name in found.columns]
    extras = [c for c in found.columns if c not in {f.name for f in declared}]
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared], *extras)


def csv_layouts(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` by their header.  Files without any line are left out.

    Tasks read only the start of each file; the driver gets one header per file.
    """

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch["path"].to_pylist()
            found = []
            for file in files:
                with open_file(file) as start, TextIOWrapper(start, encoding, newline="") as text:
                    found.append([name.removeprefix("\ufeff") for name in next(csv.reader(text), [])])
            yield pa.record_batch({"path": files, "names": pa.array(found, pa.list_(pa.string()))})

    files = spark.read.format("binaryFile").load(path).select("path")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in files.mapInArrow(headers, "path string, names array<string>").orderBy("path").collect():
        if names:
            layouts.setdefault(tuple(names), []).append(file)
    return layouts


def read_csv_layout(
    spark: SparkSession, files: list[str], base: str | None = None, encoding: str = "UTF-8", multi_line: bool = True
) -> DataFrame:
    """CSV files that share one header, as text; folders below ``base`` named ``column=value`` give columns too."""
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    return (reader.option("basePath", base) if base else reader).csv(files)


def by_field_name(raw: DataFrame, headers: Mapping[str, str], keep: Iterable[str] = ()) -> DataFrame:
    """The canonical text columns of CSV rows, whatever their order; an empty field is NULL."""
    fields = [F.when(F.col(f"`{src}`") != "", F.col(f"`{src}`")).alias(dst) for src, dst in headers.items()]
    return raw.select(*keep, *fields)


def read_order_csv(
    spark: SparkSession,
    path: str | list[str],
    headers: Mapping[str, str] = EXPORT_TO_CANONICAL,
    encoding: str = "UTF-8",
    multi_line: bool = True,
) -> DataFrame:
    """Read headered CSV exports into the 18 canonical text columns, values exactly as written.

    Quoted fields may hold commas, doubled quotes and line breaks; surrounding
    spaces and tabs are kept; an empty field, quoted or not, reads as NULL.
    ``headers`` maps CSV header -> canonical column.  Every file is read by its own
    header, so files may list their columns in different orders; extra headers are
    ignored and a missing one fails with an error naming it.

    ``multi_line`` is needed for quoted line breaks and makes each file one
    task, so a large export should arrive as many files.
    """
    parts = []
    for names, files in (csv_layouts(spark, path, encoding) or {(): []}).items():
        missing = [f for f in headers if f not in names]
        if missing:
            where = f"{files[0]} and {len(files) - 1} more" if len(files) > 1 else "".join(files) or str(path)
            raise MissingFieldError(f"order CSV at {where} is missing required field(s): {', '.join(missing)}")
        parts.append(by_field_name(read_csv_layout(spark, files, None, encoding, multi_line), headers))
    return reduce(DataFrame.unionByName, parts)
