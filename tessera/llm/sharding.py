"""Uniform shuffle of a corpus into shards whose sizes are exact.

The number of rows that go from each source block to each shard is drawn from
the multivariate hypergeometric law (a communication matrix), so shard sizes
are fixed in advance while every arrangement stays equally likely. Rows are
permuted within their block, exchanged, and permuted again within the shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table


def communication_matrix(block_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows sent from each block (row) to each shard (column). Column sums
    differ by one at most; row sums are the blocks' sizes."""
    total = sum(block_rows)
    left = np.full(n_shards, total // n_shards, np.int64)
    left[: total % n_shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), n_shards), np.int64)
    for i, rows in enumerate(block_rows):
        matrix[i] = _draw(draw, left, rows)
        left -= matrix[i]
    return matrix


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn without replacement, come from the ``good`` ones.

    Holds for any number of rows. The law is inverted over all counts within
    twelve standard deviations of the likeliest; what lies beyond is rarer than
    a random number can tell.
    """
    total = good + bad
    likeliest = (taken + 1) * (good + 1) // (total + 2)
    deviation = (taken * (good / total) * (bad / total) * ((total - taken) / max(total - 1, 1))) ** 0.5
    reach = int(12 * deviation) + 40
    low, high = max(0, taken - bad, likeliest - reach), min(good, taken, likeliest + reach)
    counts = np.arange(low, high + 1)
    # The log-ratio of each count's probability to that of the count before it.
    before, after = counts[:-1], counts[1:]
    ratios = np.log(good - before) + np.log(taken - before) - np.log(after) - np.log(bad - taken + after)
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[min(np.searchsorted(sums, draw.random() * sums[-1], "right"), len(counts) - 1)])


def _draw(draw: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """Rows that go to each shard, which has room for ``left``, out of ``rows``."""
    out, rest = np.zeros_like(left), int(left.sum())
    for j, have in enumerate(left.tolist()):
        rest -= have
        out[j] = hypergeometric(draw, have, rest, rows) if have + rest else 0
        rows -= int(out[j])
    return out


def shuffle_into_shards(rows: DataFrame, identity: list[Column], n_shards: int, blocks: int = 256,
                        seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... without gaps
    within a shard) to every row.

    ``rows`` should be slim (keys and sizes, not texts): it is checkpointed.
    ``identity`` are the columns that seed the random order; rows equal in all
    of them are interchangeable. Nulls are ordinary values and an empty table
    gives an empty result. Only ``blocks`` row counts reach the driver.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    draws = rows.withColumns({
        "_first": F.xxhash64(F.lit(seed), *identity),
        "_second": F.xxhash64(F.lit(seed + 1), *identity),
        "_copy": F.monotonically_increasing_id()})
    # The copy number lets equal rows, however many, spread over all blocks.
    draws = draws.withColumns({
        "_first": F.xxhash64("_first", "_copy"), "_second": F.xxhash64("_second", "_copy")}).drop("_copy")
    draws = draws.withColumns({"_block": F.pmod("_first", F.lit(blocks)).cast("int"),
                               "_part": F.pmod("_second", F.lit(blocks)).cast("int")}).checkpoint()

    sizes = {r["_block"]: r["count"] for r in draws.groupBy("_block").count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], n_shards, seed)
    bounds = spark.createDataFrame(
        [(b, [int(x) for x in np.cumsum(matrix[b])]) for b in range(blocks)], "_block int, _upto array<long>")

    order = F.row_number().over(Window.partitionBy("_block").orderBy("_first", "_second"))
    placed = (draws.withColumn("_rank", order).join(F.broadcast(bounds), "_block")
              .withColumn("shard", F.expr("size(filter(_upto, x -> x < _rank))"))
              .drop("_block", "_upto", "_rank", "_first"))

    cells = placed.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_second"))
    return (placed.withColumn("_within", within).join(F.broadcast(offsets), ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1)
            .drop("_part", "_before", "_within", "_second"))


def shard_documents(spark: SparkSession, tables: str, n_shards: int = 40) -> DataFrame:
    """All documents dealt into ``n_shards`` shards by a uniform shuffle whose
    shard row counts differ by one at most. ``slot`` is the place in the shard."""
    docs = read_table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    dealt = shuffle_into_shards(rows, [F.col("doc_id"), F.col("text_crc32")], n_shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
