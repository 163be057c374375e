"""Landed files: incremental file streams, lineage columns and calendar loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Files are picked up however long before the newest one they were written.
ANY_AGE = "36500d"


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType,
               files_per_trigger: int | None = 1) -> DataFrame:
    """Stream newly arrived headered CSV files with a declared schema."""
    reader = spark.readStream.schema(schema).option("header", True).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(path)


def ingest_json(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = 1) -> DataFrame:
    """Stream newly arrived JSON-lines files with a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(path)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``load_time`` (batch time) and ``source_file`` (landed file path)."""
    return df.select("*", F.current_timestamp().alias("load_time"),
                     F.col("_metadata.file_path").alias("source_file"))


def scan_files(spark: SparkSession, path: str, fmt: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of landed CSV or JSON files (a folder or a wildcard)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_dimension(spark: SparkSession, path: str, target: str, schema: T.StructType,
                   fmt: str = "json") -> DataFrame:
    """Replace the table at ``target`` with the declared columns of the landed files."""
    rows = scan_files(spark, path, fmt, schema).select(*schema.fieldNames())
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
