"""Readers for the attribution inputs, always with a declared schema.

Parquet and CSV exports are both accepted, each table as one file or a folder
of files. A Parquet table whose types differ from the declared ones and a table
that lacks a declared column are refused. CSV columns are found by their header
names, in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS

FORMATS = ("parquet", "csv")
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.{fmt}"


def table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """The first of FORMATS in which the folder holds the table."""
    for fmt in FORMATS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name, fmt))
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return fmt
    raise FileNotFoundError(f"{data_dir} holds no table {name} as {' or '.join(FORMATS)}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one input table by name from ``data_dir`` with its declared schema."""
    fmt = fmt or table_format(spark, data_dir, name)
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    read = read_parquet if fmt == "parquet" else read_csv
    return read(spark, table_path(data_dir, name, fmt), SCHEMAS[name])


def _require(path: str, schema: T.StructType, found: list[str]) -> None:
    missing = [name for name in schema.fieldNames() if name not in found]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns come out in schema order."""
    found = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    _require(path, schema, list(found))
    changed = [f"{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}" for f in schema if found[f.name] != f.dataType]
    if changed:
        raise ValueError(f"{path}: {'; '.join(changed)}")
    return spark.read.schema(schema).parquet(path)


def _csv_texts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns of a headed CSV export as text, found by name."""
    texts = spark.read.options(**CSV_OPTIONS).csv(path)
    _require(path, schema, texts.columns)
    return texts.select(*schema.fieldNames())


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export; empty fields, quoted or not, become NULL.

    A value that does not fit its column's type stops the read; use
    :func:`split_csv` to set such rows aside.
    """
    texts = _csv_texts(spark, path, schema)
    return texts.select(*(F.expr(f"CAST(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name) for f in schema))


def split_csv(
    spark: SparkSession, path: str, schema: T.StructType, seen: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """The readable rows of a headed CSV export, typed, and the others as text with a ``reason``.

    Once the readable rows are written, ``seen``, if given, holds how many ``rows``
    the export has and how many of them are ``rejected``.
    """
    texts = _csv_texts(spark, path, schema)
    typed = {f.name: F.expr(f"TRY_CAST(`{f.name}` AS {f.dataType.simpleString()})") for f in schema}
    faults = [
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")) for f in schema
    ]
    judged = texts.withColumn("reason", F.nullif(F.concat_ws("; ", *faults), F.lit("")))
    counted = judged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected")) if seen else judged
    readable = counted.where("reason IS NULL").select(*(column.alias(name) for name, column in typed.items()))
    return readable, judged.where("reason IS NOT NULL")


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A digest of the names, sizes and change times of the tables' files."""
    paths = [table_path(data_dir, name, table_format(spark, data_dir, name)) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(each).alias("s")).first()
    return f"{row['n']}-{int(row['s'] or 0) % 2**64:016x}"


class Inputs:
    """The raw input tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.fmt)

    @property
    def web_events(self) -> DataFrame:
        return self.table("web_events")

    @property
    def crm_outcomes(self) -> DataFrame:
        return self.table("crm_outcomes")

    @property
    def crm_outcome_changes(self) -> DataFrame:
        return self.table("crm_outcome_changes")

    @property
    def meta_ad_insights(self) -> DataFrame:
        return self.table("meta_ad_insights")

    @property
    def search_ad_clicks(self) -> DataFrame:
        return self.table("search_ad_clicks")

    @property
    def channel_map(self) -> DataFrame:
        return self.table("channel_map")
