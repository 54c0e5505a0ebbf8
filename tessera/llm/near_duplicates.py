"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

Texts with equal n-gram sets form one class and take part once. Classes that
agree in a band of MinHash values are candidates. Their values are compared a
few at a time, and a pair is dropped as soon as the posterior probability that
its similarity reaches the threshold falls below a tolerance. The classes the
remaining pairs connect are brought together and verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.components import connected_components, gathered, local_roots, whole_groups
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

#: MinHash values of a text, and how they fall into bands: a pair of similarity
#: 0.8 shares no band with probability (1 - 0.8**5)**25, about 5 in 100,000.
BANDS, BAND_ROWS = 25, 5
HASHES = 128
#: MinHash values compared before each look at the posterior.
STEP = 16
#: Larger groups are cut into parts of about this many rows, and every two parts are compared by a task.
PART_ROWS = 500

_DRAW = np.random.default_rng(816)
_XOR = _DRAW.integers(0, 2**32, HASHES, dtype=np.uint32)
_TIMES = _DRAW.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: tx.Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and each text's first (and the
    end). A text with fewer words has one n-gram, all its words in order."""
    found = tx.words(texts)
    hashes, at = tx.grams(found, words)
    text = found.text_of()[at]
    count = np.diff(found.first)
    for i in np.flatnonzero((count > 0) & (count < words)):
        weighted = found.hashes[found.first[i]:found.first[i + 1]] * tx.powers(tx.BASES[1], int(count[i]))
        hashes = np.append(hashes, tx.mix(weighted.sum(keepdims=True)))
        text = np.append(text, i)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def set_digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's set of n-grams."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(hashes ^ np.uint64(tx.BASES[1])))])
    return tx.mix(np.diff(sums[first]) + np.diff(first).astype(np.uint64))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (16 bits each) of texts that have n-grams."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(first) - 1, HASHES), np.uint32)
    for i in range(HASHES):
        mixed = (low ^ _XOR[i]) * _TIMES[i]
        mixed ^= mixed >> np.uint32(15)
        result[:, i] = np.minimum.reduceat(mixed * np.uint32(0x2C1B3C6D), first[:-1])
    return (result ^ (result >> np.uint32(16))).astype(np.uint16)


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """After each STEP more values, the fewest matches with which a pair stays.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m matches in n values is P(Binomial(n + 1, t) <= m)."""
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


def plausible(values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: list[int]) -> np.ndarray:
    """Which pairs of rows of ``values`` survive the incremental comparison."""
    live, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for i, limit in enumerate(limits):
        part = values[:, i * STEP:(i + 1) * STEP]
        matches = matches + (part[left[live]] == part[right[live]]).sum(1)
        stay = matches >= limit
        live, matches = live[stay], matches[stay]
    return live


def _cells(rows: DataFrame, group: str, size: str, node: str) -> DataFrame:
    """Spread rows over cells: one for a small group, one for every two parts of a
    large one. ``_part`` tells the parts of a cell apart."""
    parts = F.ceil(F.col(size) / PART_ROWS).cast("int")
    return (rows.withColumn("_parts", parts)
            .withColumn("_part", F.pmod(F.xxhash64(node, F.lit(1)), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("_cell", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .withColumn("_alone", F.col("_parts") == 1).drop("_parts"))


def _link_candidates(limits: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_cell"):
            cell, node, part = (table.column(c).to_numpy() for c in ("_cell", "node", "_part"))
            diagonal = table.column("_other").to_numpy() == part
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
            pairs = []
            left, step = np.arange(len(cell)), 1
            while len(left := left[left + step < len(cell)]):
                left = left[cell[left] == cell[left + step]]
                # A cell of two parts compares across them; each part's own cell compares within.
                wanted = left[(part[left] != part[left + step]) | diagonal[left]]
                pairs.append(np.stack([wanted, wanted + step])[:, plausible(values, wanted, wanted + step, limits)])
                step += 1
            left, right = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.int64)
            root = local_roots(len(cell), left, right)
            tied = np.flatnonzero(root != np.arange(len(cell)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["node", "root"])
    return run


def _verify(words: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_cell"):
            cells = table.column("_cell").to_numpy()
            borders = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
            out = [_verify_cell(table.slice(a, b - a).combine_chunks(), words, threshold)
                   for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
            node, links, root = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)],
                                             names=["node", "links", "root"])
    return run


def _verify_cell(table: pa.Table, words: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each class in a cell: the texts its verified partners stand for, and the first class it is tied to."""
    found = [(t.rows, *shingles(t, words)) for t in tx.chunks(table.to_batches())]
    node = table.column("node").to_numpy()
    digest = np.concatenate([set_digests(h, f) for _, h, f in found]).view(np.int64)
    # An id that several texts share brings them all; only the class's own text counts, once.
    own = np.flatnonzero(digest == node)
    own = own[np.unique(node[own], return_index=True)[1]]
    sizes = np.concatenate([np.diff(f) for _, _, f in found])
    row = np.repeat(np.arange(len(node)), sizes)
    hashes = np.concatenate([h for _, h, _ in found])
    place = np.full(len(node), -1)
    place[own] = np.arange(len(own))
    kept = place[row] >= 0
    _, gram, times = np.unique(hashes[kept], return_inverse=True, return_counts=True)
    row, shared = place[row[kept]], times[gram] > 1
    row, gram = row[shared], (np.cumsum(times > 1) - 1)[gram[shared]]
    common = np.zeros((len(own), len(own)), np.float32)
    width = max(64, (1 << 22) // max(len(own), 1))
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    for low in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(gram, [low, low + width])
        held = np.zeros((len(own), width), np.float32)
        held[row[a:b], gram[a:b] - low] = 1
        common += held @ held.T
    size = sizes[own].astype(float)
    similar = common >= threshold * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(similar, False)
    part = table.column("_part").to_numpy()[own]
    other = table.column("_other").to_numpy()[own]
    similar &= (part[:, None] != part) | (part == other)[:, None]
    weight = table.column("weight").to_numpy()[own]
    left, right = np.nonzero(np.triu(similar))
    return node[own], similar @ weight, node[own][local_roots(len(own), left, right)]


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                          tolerance: float = 1e-6) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``class_id``, the smallest doc_id
    it is linked to directly or through others, ``n_links``, the number of other
    rows whose word n-gram sets have a Jaccard similarity of ``threshold`` or
    more with its own (exact copies included), and ``first``, whether the row
    stands for its class. ``text_hash`` (Spark's xxhash64 of the text) tells rows
    that share an id apart.

    A text without words, or null, is linked to nothing and is its own class.
    Repeated rows are copies of each other; one of them is ``first``. A text found
    only in rows without an id is compared for equality alone. Counting
    the links of a group takes work in proportion to its pairs of different
    n-gram sets, spread over tasks; no pair is ever a row. Sets are told apart
    by a 64-bit digest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            hashes, first = shingles(texts, words)
            has = np.diff(first) > 0
            node = set_digests(hashes, first).view(np.int64)
            values: list = [None] * len(texts)
            if has.any():
                found = signatures(hashes, np.append(first[:-1][has], len(hashes)))
                for i, v in zip(np.flatnonzero(has), found):
                    values[i] = v.tobytes()
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), texts.rows.column("text_hash"),
                                              pa.array(node, mask=~has), pa.array(values, pa.binary())],
                                             names=["doc_id", "text_hash", "node", "signature"])

    signed = (docs.mapInArrow(sign, f"doc_id {kind}, text_hash long, node long, signature binary")
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    classes = (signed.where("node IS NOT NULL").groupBy("node")
               .agg(F.count("*").alias("weight"), F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
               .checkpoint())

    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", 1 + 2 * BAND_ROWS * i, 2 * BAND_ROWS))
    entries = classes.select("node", F.explode(F.array(*map(band, range(BANDS)))).alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("_size")).where("_size > 1")
    candidates = _cells(entries.join(shared, "band"), "band", "_size", "node").drop("band", "_size", "_alone")
    candidates = candidates.join(classes.select("node", "signature"), "node")
    pairs = (gathered(candidates, "_cell")
             .mapInArrow(_link_candidates(fewest_matches(threshold, tolerance)), "node long, root long"))
    groups = connected_components(pairs)

    sizes = groups.groupBy("root").agg(F.count("*").alias("_size"))
    members = _cells(groups.join(sizes, "root"), "root", "_size", "node").drop("root", "_size", "_alone")
    members = members.join(classes.select("node", "weight", F.col("rep").alias("doc_id")), "node")
    verified = (gathered(members.join(docs.drop("text_hash"), "doc_id").drop("doc_id"), "_cell")
                .mapInArrow(_verify(words, threshold), "node long, links long, root long").checkpoint())
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select("node", "root"))

    named = (classes.select("node", "weight", "rep").join(roots, "node", "left").join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    ids = named.groupBy("root").agg(F.min("rep").alias("class_id"))
    named = named.join(ids, "root").select("node", "root", "class_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = signed.drop("signature").join(named, "node", "left")
    # Classes of texts that share an id can share a class_id, but not a root.
    firsts = (result.where("doc_id = class_id AND node IS NOT NULL").groupBy("root")
              .agg(F.min("_row").alias("_first")))
    return (result.join(firsts, "root", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce(F.col("_row") == F.col("_first"), F.col("node").isNull() | F.col("class_id").isNull())
                    .alias("first"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row of each near-duplicate class of ``docs``, with all its columns."""
    groups = near_duplicate_groups(docs, words, threshold).where("first").select("doc_id", "text_hash")
    keyed = docs.withColumns({"_id": F.col("doc_id"), "_hash": F.xxhash64("text")})
    firsts = groups.select(F.col("doc_id").alias("_first_id"), F.col("text_hash").alias("_first_hash"))
    kept = keyed.join(firsts, F.col("_id").eqNullSafe(F.col("_first_id")) & (F.col("_hash") == F.col("_first_hash")),
                      "left_semi")
    return kept.dropDuplicates(["_id", "_hash"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents")).drop("text_hash")
