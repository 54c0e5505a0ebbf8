"""Draw the documents most like a target text collection.

Two generative models over hashed word runs are counted, one on all documents
and one on the target. A document's weight is the mean of its features'
log-ratios; Gumbel noise that follows from its id turns "take the highest
scores" into sampling without replacement that can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.crc import crc32
from tessera.llm.tallies import tally
from tessera.operators.ordering import global_positions
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table


def word_runs(texts: tx.Texts, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a space, the text each
    is from, and the number of words of each text. Only A-Z are put in lower case."""
    found = tx.words(texts)
    data, starts, ends = tx.joined(texts, found)
    data, text = tx.LOWER[data], found.text_of()
    hashes, owners = [], []
    for more in range(longest):
        first = np.flatnonzero(text[:len(text) - more] == text[more:])
        hashes.append(crc32(data, starts[first], ends[first + more]))
        owners.append(text[first])
    return np.concatenate(hashes), np.concatenate(owners), np.diff(found.first)


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's share in the target to that in the raw
    texts, rounded down. Every bucket gets one count more than it has."""
    size, in_raw, in_target = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_raw + size) / ((s + 1) * (in_target + size))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh ``docs`` (doc_id, text) by likeness to ``target`` (text) and draw ``percent`` in 100
    of those with ``least_words`` words or more.

    Returns doc_id, n_features, weight, score and rank (1 for the highest score,
    null for documents not drawn). Equal scores go by doc_id. A null text has no
    words, and a text without words has weight 0. Repeated rows are ranked one
    by one; a row without an id draws its noise as the empty id and comes before
    others of its score. An empty target leaves all weights to the raw counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in tx.chunks(batches):
            yield word_runs(texts, longest)[0] % buckets

    gain = spark.sparkContext.broadcast(gains(tally(docs.select("text"), numbers, buckets),
                                              tally(target.select("text"), numbers, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            hashes, owner, n_words = word_runs(texts, longest)
            n = np.bincount(owner, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, owner, gain.value[hashes % buckets])
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1)),
                 pa.array(n_words >= least_words)], names=["doc_id", "n_features", "weight", "_long_enough"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (docs.select("doc_id", "text")
              .mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, _long_enough boolean")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))).checkpoint())
    drawn = percent * scored.where("_long_enough").count() // 100
    order = [F.desc("_long_enough"), F.desc("score"), F.asc("doc_id")]
    return global_positions(scored, order, "_place").select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("_long_enough") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
