"""Documents whose SimHash fingerprints differ in a few bits, found by ball hashing.

Two fingerprints at most four bits apart have one in the middle, at most two
bits from each. So every fingerprint emits all its variants within two bits, and
those that meet in a variant are linked: no pair is ever compared, and a variant
that n fingerprints share gives n links, not n * n.

A fingerprint has 2,081 such variants. To shuffle fewer rows, the variants are
dealt by two thirds of their bits. At least one choice of two thirds holds at most
two of the differing bits, so one flip on either side is enough there. Those are
130 rows for each fingerprint. The remaining bits are varied after the shuffle,
and only where several fingerprints have come together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.components import connected_components, gathered, whole_groups
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

SEED = 42
#: Differing bits that still link two fingerprints: twice the bits that a variant may differ in.
RADIUS = 4
#: The thirds of the bits, one of which is left out when dealing: how far to rotate for it to come first, and its width.
THIRDS = [(0, 22), (22, 21), (43, 21)]
#: Shingles hashed, and variants compared, at a time.
SHINGLES, VARIANTS = 1 << 15, 1 << 22


def fingerprints(texts: tx.Texts, words: int = 4) -> np.ndarray:
    """The SimHash of each text over its runs of ``words`` words, repeats included: a
    bit is set if it is in more than half of the runs' XXH64 hashes."""
    from xxhash import xxh64_intdigest

    found = tx.words(texts, ~tx.SPACE, fold=False)
    data, starts, ends = tx.joined(texts, found, ~tx.SPACE)
    raw = tx.LOWER[data].tobytes()
    n_words = np.diff(found.first)
    n_runs = np.where(n_words < words, np.minimum(n_words, 1), n_words - words + 1)
    first = tx.ragged(found.first[:-1], n_runs)
    text = np.repeat(np.arange(len(texts)), n_runs)
    last = np.minimum(first + words, found.first[1:][text]) - 1
    counts = np.zeros((len(texts), 64), np.int64)
    for low in range(0, len(first), SHINGLES):
        spans = zip(starts[first[low:low + SHINGLES]].tolist(), ends[last[low:low + SHINGLES]].tolist())
        hashes = np.array([xxh64_intdigest(raw[a:b], SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        own, at = np.unique(text[low:low + SHINGLES], return_index=True)
        counts[own] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > n_runs[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _rotated(values: np.ndarray, by: int) -> np.ndarray:
    return (values << np.uint64(by)) | (values >> np.uint64(64 - by)) if by else values


def _flips(width: int) -> np.ndarray:
    """Numbers of ``width`` bits with none, one or two bits set, in this order."""
    ones = [1 << i for i in range(width)]
    return np.array([0, *ones, *(a | b for i, a in enumerate(ones) for b in ones[:i])], np.uint64)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under each variant of each two thirds of its bits. In the key,
    the number of the missing third stands in that third's place."""
    for batch in batches:
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        for number, (by, width) in enumerate(THIRDS):
            turned, flips = _rotated(values, by), _flips(64 - width)[:65 - width]
            kept = turned & np.uint64((1 << 64 - width) - 1) | np.uint64(number << 62)
            yield pa.RecordBatch.from_arrays([tx.column((kept[:, None] ^ flips).ravel()),
                                              tx.column(np.repeat(turned, len(flips)))], names=["key", "turned"])


def _links(group: np.ndarray, rest: np.ndarray, equal: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one ``group`` that share a variant of their ``rest``: each
    row in it to one of them. Rows not ``equal`` to their key have one flip left, others two.
    Variants are compared by their last bits if there are many, to bound memory."""
    code = (group.astype(np.uint64) << np.uint64(width)) | rest
    rows, closest, flips = np.arange(len(code)), np.flatnonzero(equal), _flips(width)
    total = len(rows) * (width + 1) + len(closest) * (len(flips) - width - 1)
    slices = 1 << max(0, (total // VARIANTS).bit_length())
    found = []
    for number in range(slices):
        codes, owners = [], []
        for i, flip in enumerate(flips):
            owner = rows if i <= width else closest
            variant = code[owner] ^ flip
            if slices > 1:
                mine = variant & np.uint64(slices - 1) == number
                variant, owner = variant[mine], owner[mine]
            codes.append(variant)
            owners.append(owner)
        variant, owner = np.concatenate(codes), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        again = np.append(False, variant[1:] == variant[:-1])[:len(variant)]
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
        found.append(np.unique(owner[again] * len(rows) + owner[first[again]]))
    return np.divmod(np.unique(np.concatenate(found)), max(len(rows), 1))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a whole variant, from rows sorted by key."""
    for table in whole_groups(batches, "key"):
        key, turned = (table.column(c).to_numpy().view(np.uint64) for c in ("key", "turned"))
        same = key[1:] == key[:-1]
        shared = np.append(same, False) | np.append(False, same)
        group = np.cumsum(np.append(False, ~same))[shared]
        key, turned = key[shared], turned[shared]
        for number, (by, width) in enumerate(THIRDS):
            mine = np.flatnonzero(key >> np.uint64(62) == number)
            if not len(mine):
                continue
            values = turned[mine]
            equal = (values ^ key[mine]) << np.uint64(width) == 0
            left, right = _links(group[mine], values >> np.uint64(64 - width), equal, width)
            values = _rotated(values, 64 - by if by else 0)
            yield pa.RecordBatch.from_arrays([tx.column(values[left]), tx.column(values[right])], names=["node", "root"])


def fingerprint_components(docs: DataFrame, words: int = 4) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``fingerprint``, the SimHash of its
    ``words``-word runs as 16 hexadecimal digits, and ``component_id``, the smallest
    doc_id reachable over fingerprints that differ in at most RADIUS bits.

    A text of fewer words is one run; a text without words, or null, has the
    fingerprint zero, which is linked like any other. Repeated rows share a
    fingerprint. Rows without an id are linked but never name a component, which
    is null if no row in it has an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), tx.column(fingerprints(texts, words))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long").checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    # A fingerprint becomes 130 rows, so small partitions are not merged here.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.select("fingerprint").repartition(partitions, "fingerprint").mapInArrow(_deal, "key long, turned long")
    roots = connected_components(gathered(dealt, "key").mapInArrow(_meet, "node long, root long"))
    distinct = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    named = distinct.groupBy("root").agg(F.min("first").alias("component_id"))
    return (signed.join(distinct.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def similar_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return fingerprint_components(read_table(spark, tables, "documents"))
