"""From raw documents to packed training sequences.

``run`` applies the stages in order; each is written as Parquet to the shared
checkpoint folder and read again, so a lost executor or a restart never repeats
earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_leaks
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import redact_personal_data
from tessera.llm.repetition import measure_repetition
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the length and repetition rules."""
    return measure_repetition(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_out_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return find_leaks(docs, read_table(spark, tables, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_out_benchmarks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Packed sequences of all documents in ``tables`` that pass the stages."""
    docs = read_table(spark, tables, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
