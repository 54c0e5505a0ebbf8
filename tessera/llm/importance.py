"""Quality selection by importance resampling.

Two generative models over hashed character n-grams are counted: one on texts
labelled good (the target), one on all texts (the raw corpus). A text's
log-ratio under the two is its importance weight, and Gumbel noise added to the
weights turns "take the top k" into sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

#: Buckets of hashed n-grams: the size of a model, whatever the corpus.
BUCKETS = 1 << 16
#: Buckets whose counts travel together.
BLOCK = 1 << 8
#: Bytes in an n-gram.
WIDTH = 3


def _grams(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and the number of n-grams of each text.

    Digits are folded into one and a text's last bytes have no n-gram."""
    data = np.where((texts.data >= 0x30) & (texts.data <= 0x39), np.uint8(0x30), texts.data).astype(np.uint32)
    n = max(len(data) - WIDTH + 1, 0)
    key = (data[:n] << 16) + (data[1:n + 1] << 8) + data[2:n + 2] if n else np.zeros(0, np.uint32)
    key = (key * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = np.ones(n, bool)
    for back in range(1, WIDTH):
        at = texts.offsets[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return np.where(inside, key, BUCKETS).astype(np.int64), np.maximum(np.diff(texts.offsets) - WIDTH + 1, 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task, as one row for each block of neighbouring buckets."""
    counts = np.zeros(BUCKETS, np.int64)
    for texts in tx.chunks(batches):
        counts += np.bincount(_grams(texts)[0], minlength=BUCKETS + 1)[:BUCKETS]
    yield _blocks(dict(enumerate(counts.reshape(-1, BLOCK))))


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the blocks that a task receives; it holds each block once."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
    yield _blocks(sums)


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    seen = [b for b, counts in sums.items() if counts.any()]
    return pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array([sums[b].tobytes() for b in seen], pa.binary())],
                                      names=["block", "counts"])


def gram_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of each bucket over the column ``text``, smoothed by half a count."""
    kind = "block int, counts binary"
    rows = texts.select("text").mapInArrow(_count, kind).repartition("block").mapInArrow(_add, kind)
    counts = np.full(BUCKETS, 0.5)
    for r in rows.collect():  # at most BUCKETS / BLOCK rows
        counts[r["block"] * BLOCK:(r["block"] + 1) * BLOCK] += np.frombuffer(r["counts"], np.int64)
    return np.log(counts / counts.sum())


def importance(docs: DataFrame, target: DataFrame, share: float = 0.9, sharpness: float = 40.0,
               seed: int = 5) -> DataFrame:
    """Add ``log_weight`` and ``selected`` to ``docs`` (``doc_id``, ``text``).

    ``log_weight`` is the mean log-ratio per n-gram; ``share`` of the rows is
    drawn without replacement with odds exp(sharpness * log_weight). A text
    under three bytes has weight 0, as has every text when ``target`` is empty.
    Each row has its own draw, repeated ones too, which depends on its place in
    the table as well, so the number selected is exact. ``text`` isn't returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    raw, wanted = gram_model(docs), gram_model(target)
    ratio = spark.sparkContext.broadcast(np.append(wanted - raw, 0).astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            buckets, n = _grams(texts)
            sums = np.concatenate([[0], np.cumsum(ratio.value[buckets], dtype=np.float64), np.zeros(WIDTH)])
            sums[len(buckets) + 1:] = sums[len(buckets)]
            mean = np.diff(sums[texts.offsets]) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(np.where(n > 0, mean, 0.0))],
                                             names=["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.monotonically_increasing_id()), F.lit(2**52)) + 0.5) / 2.0**52
    weighed = (docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")
               .withColumn("_key", sharpness * F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())

    # The k-th largest key lies between two approximate quantiles; only the rows between them are ranked.
    total = weighed.count()
    wanted_rows = round(share * total)
    error = 1e-5
    edges = weighed.agg(F.percentile_approx("_key", [max(0.0, 1 - share - 2 * error), min(1.0, 1 - share + 2 * error)],
                                            int(1 / error))).first()[0] or [0.0, 0.0]
    low, high = edges
    above = weighed.where(F.col("_key") > high).count()
    between = weighed.where(F.col("_key").between(low, high)).withColumn(
        "selected", F.row_number().over(Window.orderBy(F.desc("_key"))) <= wanted_rows - above)
    rest = weighed.where((F.col("_key") < low) | (F.col("_key") > high)).withColumn("selected", F.col("_key") > high)
    return rest.unionByName(between).drop("_key")


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Importance weight of every document, with texts labelled good as target, and the sample drawn."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    good = read_table(spark, tables, "labels").where("quality = 1").select("doc_id")
    # Labels grow with the documents: always a sort-merge join, so that small and large corpora run alike.
    return importance(docs, docs.join(good.hint("merge"), "doc_id"))
