"""Removal of long strings that occur earlier in the corpus, by suffix arrays.

A string of ``length`` bytes is a copy when it also starts earlier: in a row
with a smaller id, or further ahead in the same text. Every byte of a copy goes;
the first occurrence stays.

Sorting all suffixes of a corpus would move each text many times over. Instead,
each such string is filed under its anchor, the smallest hash among its 32-byte
substrings. Neighbouring strings share anchors and form pieces, one per 35 bytes
on average, and equal strings always lie in pieces of equal anchors. Pieces that
occur whole more than once are settled by their hashes. Where pieces share the
anchor but differ, as at the borders of a copied passage, their suffixes are
sorted by their first ``length`` bytes: of those that are equal there, all but
the earliest are copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.components import gathered, whole_groups
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

#: Bytes of the substrings that compete to be an anchor.
ANCHOR = 32
#: Pieces of one anchor whose suffixes are sorted together; more are sorted in parts whose results are merged.
PART_PIECES = 4000
#: A row's place: 20 bits from its text's hash, so that rows sharing an id keep apart, then the byte.
TAG_SHIFT = 43
BYTE_MASK = (1 << TAG_SHIFT) - 1

PIECE = "anchor long, content long, doc long, at long, n int"
COLUMNS = ["anchor", "content", "doc", "at", "n"]


def text_tags(texts: tx.Texts) -> np.ndarray:
    whole = tx.SubstringHashes(texts.data, 1)(texts.offsets[:-1], texts.offsets[1:])
    return ((whole >> np.uint64(44)).astype(np.int64)) << TAG_SHIFT


def pieces(texts: tx.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share an anchor: anchor hash, content hash, text, first start (in the text), starts."""
    n = len(texts.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    hashes = tx.SubstringHashes(texts.data)
    at = np.arange(len(texts.data) - ANCHOR + 1)
    grams = hashes(at, at + ANCHOR)
    # Hash above, position below: the least value is the smallest hash, leftmost among equals.
    bits = np.uint64(len(texts.data).bit_length())
    least, width, window = ((grams >> bits) << bits) | at.astype(np.uint64), 1, length - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:n]

    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:n]
    valid = np.arange(n) + length <= texts.offsets[1:][text]
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], n)
    count = np.cumsum(np.append(0, valid))
    size = count[stop] - count[first]
    content = tx.SubstringHashes(texts.data, 1)(first, first + size + length - 1)
    return grams[anchor[first]], content, text[first], first - texts.offsets[text[first]], size


def _rows(anchor, content, doc, at, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([tx.column(anchor), tx.column(content), pa.array(doc), pa.array(at),
                                       pa.array(n.astype(np.int32))], names=COLUMNS)


def _cut(length: int):
    """Pieces of all texts. Those that already occurred earlier in the same batch
    are settled here: they come out merged, with a negative count, so that a very
    common text costs a row or two per copy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in tx.chunks([batch]):
                anchor, content, text, first, size = pieces(texts, length)
                doc = texts.rows.column("doc").to_numpy()[text]
                parts.append((anchor, content, doc, text_tags(texts)[text] + first, size))
            if not parts:
                continue
            anchor, content, doc, at, size = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((at, doc))
            anchor, content, doc, at, size = (a[order] for a in (anchor, content, doc, at, size))
            _, head, which = np.unique(content, return_index=True, return_inverse=True)
            head = head[which]
            copy = (doc != doc[head]) | (at != at[head])
            yield _rows(*(a[~copy] for a in (anchor, content, doc, at, size)))
            doc, at, size = doc[copy], at[copy], size[copy]
            if len(doc):
                apart = np.flatnonzero((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + size[:-1])) + 1
                heads = np.concatenate([[0], apart])
                spread = tx.mix(at[heads].view(np.uint64) ^ tx.mix(doc[heads].view(np.uint64)))
                yield _rows(spread, spread, doc[heads], at[heads], -np.add.reduceat(size, heads))
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by anchor, content and place: whole copies (part -1),
    and one piece of each content where an anchor has several (part 0, 1, ...).

    Only the first piece of the current content is carried from batch to batch."""
    names = ["anchor", "doc", "at", "n", "part"]
    held, rank_before, sent = None, 0, True
    for batch in batches:
        anchor, content, doc, at, n = (batch.column(c).to_numpy() for c in COLUMNS)
        done = n < 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[done], doc[done], at[done], -n[done],
                                                                np.full(done.sum(), -1, np.int32))], names=names)
        rows = [a[~done] for a in (anchor, content, doc, at, n)]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
        anchor, content, doc, at, n = rows
        if not len(anchor):
            continue
        group = np.ones(len(anchor), bool)
        group[1:] = anchor[1:] != anchor[:-1]
        new = group.copy()
        new[1:] |= content[1:] != content[:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        copy = (doc != doc[head]) | (at != at[head])

        heads = np.flatnonzero(new)
        ordinal = np.arange(len(heads))
        rank = ordinal - np.maximum.accumulate(np.where(group[heads], ordinal, 0))
        if held is not None:
            rank[anchor[heads] == anchor[0]] += rank_before
        several = rank > 0
        several[:-1] |= ~group[heads[1:]]
        send = several.copy()
        if held is not None and sent:
            send[0] = False
        chosen = heads[send]
        part = np.concatenate([np.full(copy.sum(), -1), rank[send] // PART_PIECES]).astype(np.int32)
        picked = np.concatenate([np.flatnonzero(copy), chosen])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[picked], doc[picked], at[picked], n[picked], part)],
                                         names=names)
        last = heads[-1]
        sent = bool(several[-1])
        rank_before = int(rank[-1])
        held = [a[last:last + 1] for a in rows]


def _bytes_of(length: int):
    """The bytes of the pieces listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            wanted = texts.rows.column("wanted")
            text = np.repeat(np.arange(len(texts)), np.diff(wanted.offsets.to_numpy()))
            found = wanted.flatten()
            at = found.field("at").to_numpy()
            mine = np.flatnonzero(at & ~BYTE_MASK == text_tags(texts)[text])
            begin = texts.offsets[text[mine]] + (at[mine] & BYTE_MASK)
            end = begin + found.field("n").to_numpy()[mine] + length - 1
            raw = texts.data.tobytes()
            rows = found.take(pa.array(mine))
            yield pa.RecordBatch.from_arrays(
                [rows.field("cell"), rows.field("split"), texts.rows.column("doc").take(pa.array(text[mine])),
                 rows.field("at"), pa.array([raw[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=["cell", "split", "doc", "at", "bytes"])
    return run


def _ranked(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix of ``data`` by its first ``depth`` bytes (prefix doubling)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for j in range(8):
        keys = (keys << np.uint64(8)) | padded[j:j + len(data)]
    rank, width = _ranked(keys), 8
    while width < depth:
        step = min(width, depth - width)
        after = np.zeros(len(data), np.int64)
        after[:-step] = rank[step:] + 1
        rank = _ranked(rank * (len(data) + 2) + after)
        width += step
    return rank


def _previous_factors(length: int):
    """Starts whose longest previous factor has ``length`` bytes or more, among
    pieces of the same anchor; and, of anchors sorted in parts, the others too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            strings = table.column("bytes").combine_chunks().cast(pa.large_binary())
            doc, at, split, cell = (table.column(c).to_numpy() for c in ("doc", "at", "split", "cell"))
            offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
            data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            starts = np.diff(offsets) - length + 1
            piece = np.repeat(np.arange(len(doc)), starts)
            inner = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
            rank = suffix_ranks(data, length)[offsets[piece] + inner]
            doc, place, cell = doc[piece], at[piece] + inner, cell[piece]
            # In suffix order, equal prefixes stand together with their places ascending, so the
            # first of a run has no previous factor of this length and all others have.
            order = np.lexsort((place, doc, rank))
            first = np.ones(len(order), bool)
            first[1:] = rank[order[1:]] != rank[order[:-1]]
            head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            copy = (doc[order] != doc[head]) | (place[order] != place[head])
            found = order[copy]
            found = found[np.lexsort((place[found], doc[found]))]
            d, p = doc[found], place[found]
            heads = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (p[1:] != p[:-1] + 1)])[:len(d)])
            sizes = np.diff(np.append(heads, len(d)))
            rest = order[~copy & split[piece[order]]]
            strings = tx.SubstringHashes(data, 1)(offsets[piece[rest]] + inner[rest], offsets[piece[rest]] + inner[rest] + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([d[heads], doc[rest]])), pa.array(np.concatenate([p[heads], place[rest]])),
                 pa.array(np.concatenate([sizes, np.ones(len(rest), np.int64)]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(heads), np.int64), strings.view(np.int64)]),
                          mask=np.arange(len(heads) + len(rest)) < len(heads))],
                names=["doc", "at", "n", "string"])
    return run


def _remove(length: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches):
            copies = texts.rows.column("copies")
            text = np.repeat(np.arange(len(texts)), np.diff(copies.offsets.to_numpy()))
            found = copies.flatten()
            at = found.field("at").to_numpy()
            mine = at & ~BYTE_MASK == text_tags(texts)[text]
            begin = texts.offsets[text[mine]] + (at[mine] & BYTE_MASK)
            end = begin + found.field("n").to_numpy()[mine] + length - 1
            size = len(texts.data)
            change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
            gone = np.append(np.cumsum(change)[:size] > 0, False)
            total = lambda mask: np.diff(np.append(0, np.cumsum(mask))[texts.offsets])
            opens = gone[:size].copy()
            borders = np.zeros(size + 1, bool)
            borders[texts.offsets] = True
            opens[1:] &= ~gone[:size - 1] | borders[1:size] if size else True
            left = texts.data[~gone[:size]].tobytes()
            kept = np.append(0, np.cumsum(~gone[:size]))[texts.offsets].tolist()
            parts = [left[a:b] for a, b in zip(kept[:-1], kept[1:])]
            result = [texts.rows.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(total(gone[:size])),
                      pa.array(total(opens)), pa.array(parts, pa.binary()) if kind == "binary" else
                      pa.array([hashlib.sha256(p).hexdigest() for p in parts])]
            yield pa.RecordBatch.from_arrays(result, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100, digest: bool = False) -> DataFrame:
    """Remove from every text the bytes of strings of ``length`` bytes that start earlier.

    ``docs`` has doc_id (a whole number) and text. Returns doc_id, n_bytes,
    n_removed, n_spans (runs removed) and ``kept``: the remaining bytes, or their
    SHA-256 in hexadecimal with ``digest``. Cuts go by bytes, so the remaining
    bytes need not be valid UTF-8. A null text is empty; a null id sorts first.
    Rows that share an id are ordered by their texts' hashes; rows equal in both
    are the same place, so neither is a copy of the other.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), "text")

    cut = docs.select("doc", "text").mapInArrow(_cut(length), PIECE)
    settled = (gathered(cut, "anchor", "content", "doc", "at")
               .mapInArrow(_settle, "anchor long, doc long, at long, n int, part int").checkpoint())

    open_pieces = settled.where("part >= 0")
    large = open_pieces.where("part > 0").select("anchor").distinct().withColumn("split", F.lit(True))
    wanted = (open_pieces.join(large, "anchor", "left")
              .groupBy("doc").agg(F.collect_list(F.struct(
                  F.xxhash64("anchor", "part").alias("cell"), F.coalesce("split", F.lit(False)).alias("split"),
                  "at", "n")).alias("wanted")))
    strings = (docs.join(wanted, "doc").select("doc", "text", "wanted")
               .mapInArrow(_bytes_of(length), "cell long, split boolean, doc long, at long, bytes binary"))
    factors = (gathered(strings, "cell")
               .mapInArrow(_previous_factors(length), "doc long, at long, n int, string long").checkpoint())
    # Strings first in their part are copies when another part has them earlier.
    firsts = factors.where("string IS NOT NULL")
    earliest = firsts.groupBy("string").agg(F.min(F.struct("doc", "at")).alias("_first"))
    across = firsts.join(earliest, "string").where("struct(doc, at) != _first")

    columns = ["doc", "at", "n"]
    copies = (settled.where("part = -1").select(columns).unionByName(factors.where("string IS NULL").select(columns))
              .unionByName(across.select(columns))
              .groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("copies")))
    none = F.array().cast("array<struct<at:bigint,n:int>>")
    return (docs.join(copies, "doc", "left").select("doc_id", "text", F.coalesce("copies", none).alias("copies"))
            .mapInArrow(_remove(length, "string" if digest else "binary"),
                        f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, "
                        f"kept {'string' if digest else 'binary'}"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the 100-byte strings that start earlier; the remaining bytes as a digest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
