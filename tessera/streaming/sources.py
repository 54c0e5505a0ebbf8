"""Streaming sources for landed tables and topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.sources import storage
from tessera.sources.tables import table_path


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in a table location, with the table's schema.

    A location that is a single file is read through a one-file glob, since
    the file source lists a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        folder, base = os.path.split(path)
        pattern = os.path.join(folder, base[:-1] + "[" + base[-1] + "]")
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Records of Kafka topics shaped like a landed topic table: offset,
    partition, arrived_at (broker timestamp), topic and the UTF-8 value.
    Needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.selectExpr("offset", "partition", "timestamp AS arrived_at", "topic",
                          "CAST(value AS STRING) AS value")
