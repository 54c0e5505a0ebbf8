"""Versioned table snapshots with an atomic switch.

A job writes a new version folder, then replaces a one-line pointer file by
an atomic rename. Readers follow the pointer, so they see the old snapshot or
the new one, never a half-written one. All of it goes through Spark's file
systems, so a table can live on any shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import storage

POINTER = "_CURRENT"


def write_version(df: DataFrame, table: str, version: int) -> str:
    name = f"v={version:012d}"
    df.write.mode("overwrite").parquet(f"{table}/{name}")
    storage.replace_text(df.sparkSession, f"{table}/{POINTER}", name)
    return f"{table}/{name}"


def current_version(spark: SparkSession, table: str) -> str | None:
    name = storage.read_text(spark, f"{table}/{POINTER}")
    return f"{table}/{name.strip()}" if name else None


def version_number(spark: SparkSession, table: str) -> int:
    """Number of the current version, or -1 before the first. A stream skips
    batches up to it: writing one again would replace the version it reads."""
    path = current_version(spark, table)
    return int(path.rsplit("=", 1)[1]) if path else -1


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    path = current_version(spark, table)
    return spark.read.parquet(path) if path else None
