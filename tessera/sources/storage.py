"""Small files and path checks on whatever file system Spark reads and writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _locate(spark, path)
    return fs.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, place = _locate(spark, path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when there is none."""
    fs, place = _locate(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file beside ``path`` and rename it over it, so that
    readers see the old content or the new."""
    jvm = spark._jvm
    fs, new = _locate(spark, path + ".new")
    stream = fs.create(new, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)
