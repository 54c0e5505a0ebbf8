"""Align the tokens of two tokenizers over a corpus and count which ids stand together.

Where a token of tokenizer A and one of tokenizer B end at the same byte, the two
are linked, and the text is cut into groups there. Most groups are one token of
each with the same bytes. A table made once from both vocabularies gives B's id
for such an A id, so these links need one number each and are counted in a
vector as long as the vocabulary. Only links of other groups are shuffled as pairs.

Neither tokenizer joins characters across the beginning of a word, so each
distinct word is encoded and aligned once and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.tallies import tally
from tessera.session import scratch_path, ship_package
from tessera.sources.tables import read_table

#: Distinct words, and bytes of them, that a Python worker remembers; beyond either the memory starts afresh.
REMEMBERED_WORDS, REMEMBERED_BYTES = 200_000, 1 << 24
#: New words encoded at a time.
NEW_WORDS = 1 << 13
#: Pairs that make up more than one in this many links are looked up in memory. There are fewer than this many of them.
FREQUENT = 1 << 17


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, the bytes of their ids, and B's id with the same bytes for each A id (else -1)."""

    def __init__(self, path_a: str, path_b: str):
        # A Spark task has one core; the tokenizer would otherwise start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(alphabet[c] for c in entry)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in pieces]
        spelled = {self.bytes_b[i]: i for i, _ in pieces
                   if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.spelling_a, self.spelling_b = Spelling(self.bytes_a), Spelling(self.bytes_b)
        #: Every id as text, followed by a comma, by the end of a group's A tokens, or by the end of the group.
        self.written = [b"%d%s" % (i, sign) for i in range(max(len(self.bytes_a), len(pieces))) for sign in (b",", b"|", b";")]
        self.same = np.array([spelled.get(found, -1) for found in self.bytes_a], np.int64)


class Spelling:
    """Bytes of token ids, laid end to end for lookups of many ids at once."""

    def __init__(self, table: list[bytes]):
        self.sizes = np.array([len(x) for x in table])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(table), np.uint8)

    def matches(self, ids: np.ndarray, word: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the ids of each word (``word`` tells whose each is) have the bytes of that word;
        ``data`` holds all words end to end, ``sizes`` their lengths."""
        right = np.bincount(word, self.sizes[ids], len(sizes)) == sizes
        ids, data = ids[right[word]], data[np.repeat(right, sizes)]
        wrong = np.flatnonzero(self.data[tx.ragged(self.starts[ids], self.sizes[ids])] != data)
        right[np.flatnonzero(right)[np.searchsorted(np.cumsum(sizes[right]), wrong, "right")]] = False
        return right


class Aligner:
    """Aligns texts word by word, remembering each distinct word."""

    def __init__(self, path_a: str, path_b: str):
        self.vocabularies = Vocabularies(path_a, path_b)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.groups: list[bytes] = []
        self.same: list[bytes] = []
        self.other: list[bytes] = []
        #: For each word: whether its tokens spell it, tokens of A and B, links of one-to-one groups and others.
        self.facts = np.zeros((1024, 5), np.int64)
        self.size = 0

    def _learn(self, words: list[bytes]) -> None:
        """Encode words and cut them into groups, all at once: laid end to end, both token
        sequences have the same length, and a group ends wherever a token of each does."""
        known, texts = self.vocabularies, [w.decode() for w in words]
        found_a = [e.ids for e in known.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        found_b = known.b.encode(texts, num_threads=1)
        n_a, n_b = (np.fromiter(map(len, found), np.int64, len(words)) for found in (found_a, found_b))
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (found_a, found_b))
        word_a, word_b = np.repeat(np.arange(len(words)), n_a), np.repeat(np.arange(len(words)), n_b)
        data = np.frombuffer(b" " + b" ".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        right = known.spelling_a.matches(a, word_a, data, lengths) & known.spelling_b.matches(b, word_b, data, lengths)
        a, b, kept = a[right[word_a]], b[right[word_b]], np.flatnonzero(right)
        ends, last_a, last_b = np.intersect1d(np.cumsum(known.spelling_a.sizes[a]), np.cumsum(known.spelling_b.sizes[b]),
                                              assume_unique=True, return_indices=True)

        # Written out, each group has its A tokens and then its B tokens, the last of either with a sign of its own.
        written = np.zeros(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        written[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 3 * a + sign_a
        written[np.arange(len(b)) + (last_a + 1)[group_b]] = 3 * b + sign_b
        parts = list(map(known.written.__getitem__, written.tolist()))

        same = known.same[a[last_a]] == b[last_b]
        pairs = (a[last_a] * len(known.bytes_b) + b[last_b])[~same].tobytes()
        ids = a[last_a][same].astype(np.int32).tobytes()
        sizes = np.zeros((len(words), 5), np.int64)
        sizes[:, 0] = right
        sizes[kept, 1], sizes[kept, 2] = n_a[kept], n_b[kept]
        owner = np.searchsorted(np.cumsum(lengths[kept]), ends)
        sizes[kept, 3] = np.bincount(owner[same], minlength=len(kept))
        sizes[kept, 4] = np.bincount(owner[~same], minlength=len(kept))

        cuts = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(sizes, 0)])
        tokens, ones, others = (cuts[:, 1] + cuts[:, 2]).tolist(), (4 * cuts[:, 3]).tolist(), (8 * cuts[:, 4]).tolist()
        n = len(self.groups)
        while n + len(words) > len(self.facts):
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)])
        self.facts[n:n + len(words)] = sizes
        self.slots.update(zip(words, range(n, n + len(words))))
        self.groups += [b"".join(parts[i:j]) for i, j in zip(tokens[:-1], tokens[1:])]
        self.same += [ids[i:j] for i, j in zip(ones[:-1], ones[1:])]
        self.other += [pairs[i:j] for i, j in zip(others[:-1], others[1:])]
        self.size += sum(map(len, words))

    def __call__(self, texts: tx.Texts) -> dict[str, pa.Array]:
        """For each text: tokens of A and B, the digest of its groups, its one-to-one links and the others."""
        starts, ends, first = cut_words(texts)
        raw = texts.data.tobytes()
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        new = set(words) - self.slots.keys()
        if len(self.slots) + len(new) > REMEMBERED_WORDS or self.size > REMEMBERED_BYTES:
            self._forget()
            new = set(words)
        words_to_learn = list(new)
        for low in range(0, len(words_to_learn), NEW_WORDS):
            self._learn(words_to_learn[low:low + NEW_WORDS])
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

        # A text with a word that its tokens don't spell has no tokens at all.
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        whole = np.bincount(text, self.facts[slots, 0] == 0, len(texts)) == 0
        slots = slots[whole[text]]
        first = np.concatenate([[0], np.cumsum(np.where(whole, np.diff(first), 0))])
        totals = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.facts[slots], 0)])[first]
        chosen, borders = slots.tolist(), first.tolist()
        digests = [hashlib.sha256(b"".join(map(self.groups.__getitem__, chosen[a:b]))[:-1]).hexdigest() if b > a else ""
                   for a, b in zip(borders[:-1], borders[1:])]
        same = [b"".join(map(self.same.__getitem__, chosen[a:b])) for a, b in zip(borders[:-1], borders[1:])]
        other = [b"".join(map(self.other.__getitem__, chosen[a:b])) for a, b in zip(borders[:-1], borders[1:])]
        n = np.diff(totals, axis=0)
        return {"n_a": pa.array(n[:, 1]), "n_b": pa.array(n[:, 2]), "n_groups": pa.array(n[:, 3] + n[:, 4]),
                "groups_sha256": pa.array(digests, pa.string()),
                "same": pa.array(same, pa.binary()), "other": pa.array(other, pa.binary())}


def cut_words(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts at spaces after a character that isn't white space: start and end of
    each part, without that space, and the first part of each text (and the end).

    A space that ends a text stays with the part before it. No cut is made after
    characters whose first byte is C2 or E1 to E3, among which are all other white
    space and the sign that tokenizer B writes for a space.
    """
    data, offsets = texts.data, texts.offsets
    at = np.flatnonzero(data == 0x20)
    owner = tx.crossing(texts, at)
    at = at[(at > offsets[owner]) & (at < offsets[owner + 1] - 1)]
    before, second, third = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    doubtful = (before >= 0x80) & ((second == 0xC2) | (third >= 0xE1) & (third <= 0xE3))
    at = at[(before > 0x20) & ~doubtful]
    filled = np.flatnonzero(np.diff(offsets))
    starts = np.sort(np.concatenate([offsets[filled], at + 1]))
    ends = np.sort(np.concatenate([offsets[filled + 1], at]))
    return starts, ends, np.searchsorted(starts, offsets)


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of packed arrays end to end, and the row of each."""
    packed = column.to_pylist()
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(packed), kind), np.repeat(np.arange(len(packed)), sizes)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(_numbers(batch.column("other"), np.int64)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "count"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each text of ``docs`` (doc_id, text), with a space before it, between the
    byte-level tokenizer at ``path_a`` and the SentencePiece model at ``path_b``.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair of ids is counted most among those of its B id, ties included),
    count_sum (over the links, how often the pair is linked in all texts) and
    groups_sha256 (of ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those that
    the tokens of A or B don't spell byte for byte, have zeros and an empty digest.
    Repeated rows count each time. The files must exist on every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path_a, path_b) not in _ALIGNERS:
            _ALIGNERS[path_a, path_b] = Aligner(path_a, path_b)
        for texts in tx.chunks(batches):
            found = _ALIGNERS[path_a, path_b](texts)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *found.values()], names=["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long"
    path = scratch_path(spark, f"alignment-{uuid.uuid4().hex}")
    (docs.select("doc_id", "text")
     .mapInArrow(align, f"doc_id {kind}, {counts}, groups_sha256 string, same binary, other binary")
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)

    vocabularies = Vocabularies(path_a, path_b)
    same, size_b = vocabularies.same, len(vocabularies.bytes_b)
    same_counts = tally(aligned.select("same"), lambda batches: (_numbers(b.column("same"), np.int32)[0] for b in batches),
                        len(same))
    pairs = (aligned.select("other").mapInArrow(_count_pairs, "pair long, count long")
             .groupBy("pair").agg(F.sum("count").alias("count")).checkpoint())

    # The highest count of each B id: one number for each id of the vocabulary.
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, same[same >= 0], same_counts[same >= 0])
    for r in pairs.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("count").alias("n")).collect():
        best[r["b"]] = max(best[r["b"]], r["n"])
    total = pairs.agg(F.sum("count")).first()[0] or 0
    frequent = pairs.where(F.col("count") * FREQUENT > total).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast((same, same_counts, best, *(c.to_numpy() for c in frequent.columns)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, same_counts, best, keys, key_counts = shared.value
        keys, key_counts = np.append(keys, np.iinfo(np.int64).max), np.append(key_counts, 0)
        for batch in batches:
            ids, row = _numbers(batch.column("same"), np.int32)
            pair, pair_row = _numbers(batch.column("other"), np.int64)
            at = np.searchsorted(keys, pair)
            known = keys[at] == pair
            count = np.concatenate([same_counts[ids], key_counts[at[known]]])
            top = count == best[np.concatenate([same[ids], pair[known] % size_b])]
            row = np.concatenate([row, pair_row[known]])
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row, top)
            np.add.at(sums[1], row, count)
            ends = np.concatenate([[0], np.cumsum(np.bincount(pair_row[~known], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *map(pa.array, sums), pa.ListArray.from_arrays(ends.astype(np.int32), pair[~known])],
                names=["_row", "n_best", "count_sum", "rare"])

    weighed = aligned.select("_row", "same", "other").mapInArrow(
        weigh, "_row long, n_best long, count_sum long, rare array<long>").checkpoint()
    highest = spark.createDataFrame(pa.table({"b": np.arange(size_b), "most": best}))
    rare = (weighed.select("_row", F.explode("rare").alias("pair")).join(pairs, "pair")
            .join(F.broadcast(highest), F.col("pair") % size_b == F.col("b"))
            .select("_row", (F.col("count") == F.col("most")).cast("long").alias("n_best"), F.col("count").alias("count_sum")))
    sums = (weighed.drop("rare").unionByName(rare).groupBy("_row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("same", "other").join(sums, "_row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Alignment of all documents between the byte-level and the SentencePiece vocabulary in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
