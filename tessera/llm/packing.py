"""Packing documents into training sequences of fixed length by patterns.

A pattern is a combination of a few document lengths that fills a sequence
exactly. Non-negative least squares fits how often each pattern is used to the
histogram of lengths; the counts are rounded down and what is left over is
packed by best fit. All of this happens on the histogram, whose size is bounded
by the sequence length; the documents then find their places by their rank
among documents of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

END_OF_DOCUMENT = 1
#: Distinct words whose ids a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000

#: ASCII letters are kind 1, ASCII punctuation kind 2. An apostrophe is neither: it can belong to the letters after it.
KINDS = np.zeros(256, np.uint8)
KINDS[[c for c in range(0x21, 0x7F) if c != 0x27 and not chr(c).isalnum()]] = 2
KINDS[[c for c in range(0x41, 0x7B) if chr(c).isalpha()]] = 1

LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Valid for tokenizers that, like the word-level BPE here, ignore case and never
    join characters across white space or letters with punctuation; each text's
    ids then are those of its words in a row. Words of Latin letters alone skip
    the tokenizer's normalisation, which leaves them as they are but for case.
    The tokenizer's markers, such as <|endoftext|>, are words of their own wherever
    they stand.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        markers = sorted((t.content for t in self.encoder.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.markers = re.compile("|".join(map(re.escape, markers)).encode() or b"(?!)")
        letters = [c for c in map(chr, range(0x100)) if LETTERS.fullmatch(c)]
        self.bytes_of = {ord(c): self.encoder.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self._forget()

    def _encode(self, words: list[str]) -> list[list[int]]:
        model, found, rest = self.encoder.model, [], []
        for i, word in enumerate(words):
            if LETTERS.fullmatch(word):
                found.append([t.id for t in model.tokenize(word.lower().translate(self.bytes_of))])
            else:
                found.append([])
                rest.append(i)
        if rest:
            for i, e in zip(rest, self.encoder.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
                found[i] = e.ids
        return found

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(1 << 20, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        encoded = self._encode(words)
        flat = np.array([i for ids in encoded for i in ids], np.uint32)
        n, used = len(self.known), int(self.starts[len(self.known)])
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[used:used + len(flat)] = flat
        self.starts[n + 1:n + len(words) + 1] = used + np.cumsum([len(ids) for ids in encoded])
        self.known.update(zip(hashes, range(n, n + len(words))))

    def _words(self, texts: tx.Texts) -> tx.Words:
        spans = np.array([m.span() for m in self.markers.finditer(texts.data.tobytes())], np.int64).reshape(-1, 2)
        spans = spans[tx.crossing(texts, spans[:, 0]) == tx.crossing(texts, spans[:, 1] - 1)]
        found = tx.words(texts, ~tx.SPACE, kinds=KINDS, cuts=spans.ravel())
        if not len(spans):
            return found
        # The parts of a marker become one word.
        head = np.searchsorted(found.starts, spans[:, 0])
        found.ends[head] = spans[:, 1]
        found.hashes[head] = tx.SubstringHashes(tx.lower(texts.data))(*spans.T)
        marker = np.searchsorted(spans[:, 0], found.starts, "right") - 1
        part = (marker >= 0) & (found.starts > spans[marker, 0]) & (found.starts < spans[marker, 1])
        gone = np.concatenate([[0], np.cumsum(part)])
        return tx.Words(found.starts[~part], found.ends[~part], found.hashes[~part], found.first - gone[found.first])

    def __call__(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text closed by END_OF_DOCUMENT, and each text's first (and the end)."""
        found = self._words(texts)
        hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            raw, at = texts.data.tobytes(), first[new]
            self._learn([keys[i] for i in new],
                        [raw[s:e].decode("utf-8") for s, e in zip(found.starts[at].tolist(), found.ends[at].tolist())])
        slot = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        # Each text's closing id is a further "word" after its last one.
        start = np.insert(self.starts[slot], found.first[1:], -1)
        length = np.insert(self.starts[slot + 1] - self.starts[slot], found.first[1:], 1)
        ends = np.cumsum(length)
        ids = np.arange(ends[-1]) - np.repeat(ends - length, length) + np.repeat(start, length)
        out = np.where(ids < 0, np.uint32(END_OF_DOCUMENT), self.ids[ids])
        return out, np.concatenate([[0], ends[found.first[1:] + np.arange(len(texts))]])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        encode = _TOKENIZERS[tokenizer]
        for texts in tx.chunks(batches):
            ids, first = encode(texts)
            sizes = np.diff(first)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            begin = (first[row] + piece * capacity) * 4
            crc = [zlib.crc32(raw[b:e]) for b, e in zip(begin.tolist(), (begin + 4 * length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def length_patterns(histogram: np.ndarray, step: int) -> np.ndarray:
    """Combinations of two, three and four lengths that add up to the capacity,
    one per row, padded with 0. Threes and fours are taken on a grid of ``step``."""
    capacity = len(histogram) - 1
    present = histogram > 0
    a = np.arange(1, capacity // 2 + 1)
    patterns = [np.stack([capacity - a, a, 0 * a, 0 * a], 1)]
    grid = np.flatnonzero(present[:capacity // 2])
    grid = grid[np.unique(np.round(np.linspace(0, len(grid) - 1, max(1, capacity // (2 * step)))).astype(int))] \
        if len(grid) else grid
    x, y = np.meshgrid(grid, np.flatnonzero(present[:capacity]), indexing="ij")
    z = capacity - x - y
    fits = (x <= y) & (y <= z)
    patterns.append(np.stack([z[fits], y[fits], x[fits], 0 * x[fits]], 1))
    few = grid[:: max(1, len(grid) // 24)]
    u, v, w = (g.ravel() for g in np.meshgrid(few, few, np.flatnonzero(present[:capacity]), indexing="ij"))
    rest = capacity - u - v - w
    fits = (u <= v) & (v <= w) & (w <= rest)
    patterns.append(np.stack([rest[fits], w[fits], v[fits], u[fits]], 1))
    found = np.concatenate(patterns)
    return found[(present[found] | (found == 0)).all(1)]


def fit_patterns(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the
    lengths used come close to the histogram (accelerated projected gradient)."""
    size, used = len(histogram), patterns > 0
    weight = used.astype(float)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weight * x[:, None]).ravel(), size)

    # The step follows from a bound on the largest eigenvalue: by rows and columns of the pattern matrix.
    step = 1 / (weight.sum(1).max() * max(1.0, np.bincount(patterns.ravel(), weight.ravel(), size).max()))
    scale = np.maximum(np.bincount(patterns.ravel(), weight.ravel(), size), 1)
    x = np.where(used, (histogram / scale)[patterns], np.inf).min(1)
    ahead, speed = x.copy(), 1.0
    for _ in range(rounds):
        gradient = ((lengths(ahead) - histogram)[patterns] * weight).sum(1)
        new = np.maximum(ahead - step * gradient, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def plan_sequences(histogram: np.ndarray, step: int = 16) -> np.ndarray:
    """Places for every document length, given how many documents have it.

    Rows are (length, rank from, count, first sequence, offset): documents of
    this length with ranks from ... from + count - 1 go to successive sequences
    at this offset. The number of rows depends on the capacity, not on the
    number of documents.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    rank, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, int(rank[length]), count, first, offset))
        rank[length] += count
        left[length] -= count

    if left[capacity]:
        sequence = int(left[capacity])
        place(capacity, sequence, 0, 0)
    patterns = length_patterns(left, step)
    if len(patterns):
        times = np.floor(fit_patterns(patterns, left) + 1e-9).astype(np.int64)
        for i in np.flatnonzero(times)[np.argsort(-times[times > 0], kind="stable")]:
            lengths, repeats = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            count = int(min(times[i], (left[lengths] // repeats).min()))
            offset = 0
            for length in patterns[i][patterns[i] > 0].tolist() if count else []:
                place(length, count, sequence, offset)
                offset += length
            sequence += count

    # Best fit, longest first, many equal documents and equal gaps at a time.
    gaps: dict[int, list[tuple[int, int]]] = {}  # free ids -> runs of sequences (first, count)
    free = np.zeros(capacity + 1, bool)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            fitting = np.flatnonzero(free[length:])
            if len(fitting):
                room = length + int(fitting[0])
                first, count = gaps[room].pop()
                take = min(count, int(left[length]))
                if take < count:
                    gaps[room].append((first + take, count - take))
                free[room] = bool(gaps[room])
            else:
                # New sequences take as many documents of this length as fit one after the other.
                room, first = capacity, sequence
                take = max(1, int(left[length]) // (capacity // length))
                sequence += take
            place(length, take, first, capacity - room)
            if room > length:
                gaps.setdefault(room - length, []).append((first, take))
                free[room - length] = True
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, blocks: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (with ``length``, 1 to ``capacity``).

    Documents of one length are ranked in ``blocks`` parts, so a very common
    length is no single task's work. Pieces are checkpointed. An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    pieces = pieces.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))).checkpoint()
    cells = pieces.groupBy("length", "_block").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows
        histogram[r["length"]] = r["n"]
    plan = plan_sequences(histogram)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("ids_crc32"))
    ranked = (pieces.withColumn("_within", within).join(offsets, ["length", "_block"])
              .withColumn("_rank", F.col("_before") + F.col("_within") - 1).drop("_before", "_within", "_block"))
    kept = [f for f in ranked.schema.fields if f.name != "_rank"]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, low, _, first, offset = plan.value.T
        keys = (length << 48) + low
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(first[at] + rank - low[at]), pa.array(offset[at])],
                names=[*(f.name for f in kept), "sequence_id", "offset"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "sequence_id long", "offset long"])
    return ranked.mapInArrow(locate, fields)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` ids.

    A null text counts as empty and still has its closing id. Only documents
    longer than a sequence are cut. ``tokenizer`` defaults to the word-level BPE
    in the folder TOKENIZER_DIR, and must exist on every executor.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(cut_into_pieces(docs, path, capacity), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 4096."""
    return pack_documents(read_table(spark, tables, "documents"))
