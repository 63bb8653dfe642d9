"""File readers and writers: text, CSV, JSON and Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, header: bool = False,
             schema: StructType | str | None = None) -> DataFrame:
    """CSV with every field as text under ``_c0``, ``_c1``... unless a header or
    schema names them. Missing and empty fields are NULL; a field wholly in
    double quotes loses the quotes; nothing is trimmed or converted."""
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def tuple_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row as one text line such as '(word,3)'."""
    return df.select(
        F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in columns]), F.lit(")")).alias("value")
    )


def write_tuple_text(df: DataFrame, columns: Sequence[str], path: str, order: Sequence[str] | None = None) -> None:
    """Write rows as '(a,b)' text lines; with ``order`` the files follow that order."""
    out = df.orderBy(*order) if order else df
    tuple_lines(out, columns).write.mode("overwrite").text(path)


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", **options: str) -> None:
    """Write as 'json', 'csv' or 'parquet' (CSV with a header line by default)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        options = {"header": "true", **options}
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
