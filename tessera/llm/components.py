"""Connected components of a graph of links, and streaming over grouped rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, root: longs): root is the
    smallest node it is connected to.

    Alternates large-star and small-star steps: a node's neighbours are linked
    to the smallest of them, which keeps the number of links and needs a number
    of rounds that grows with the logarithm of the longest path. Minima are
    pre-aggregated and joined back, so a node with very many links is no single
    task's work. Each round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("node", "root").where("node != root").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least"))
        least = least.select("node", F.least("node", "_least").alias("_least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("_least").alias("root")))
        large = large.where("node != root").distinct()

        down = large.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        least = down.groupBy("node").agg(F.min("root").alias("_least"))
        small = (down.join(least, "node").select(F.col("root").alias("node"), F.col("_least").alias("root"))
                 .unionByName(least.withColumnRenamed("_least", "root")))
        links = small.where("node != root").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            break
        state = now
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())


def gathered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows of equal ``key`` in one partition, side by side. The number of
    partitions is given outright: what follows takes long for few bytes, so
    merging small partitions by their size would leave most cores idle."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, key).sortWithinPartitions(key, *order)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of 0 ... n - 1 by the links left - right."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root
