"""Benchmark passages in training text, found despite edits.

An item that may differ in e words is cut into e + 1 runs. An edit touches one run
at most, so a passage within the tolerance holds at least one of them unchanged.
Every run of words of a document is looked up among them, and the item's whole
window around each hit is verified by its exact edit distance, counted in words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: By default, items of fewer words must occur unchanged: with an edit they can't be told from ordinary text.
EDITED_WORDS = 8
#: Of a longer run, so many words are looked up.
RUN_WORDS = 8
#: Table cells worked on at once when edit distances are verified.
CELLS = 1 << 17
#: Benchmark text sent to the tasks at a time; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20


def split_words(texts: tx.Texts) -> tx.Words:
    """Words regardless of case and ASCII punctuation; in scripts without spaces, each character is one."""
    return tx.words(texts, cuts=tx.unspaced(texts.data))


def allowed_edits(size: np.ndarray, tolerance: float, edited_words: int = EDITED_WORDS) -> np.ndarray:
    """The most edits with which items of ``size`` words still count as found."""
    return np.where(size < edited_words, 0, np.floor(tolerance * size + 1e-9)).astype(np.int64)


class Benchmark:
    """Items as word hashes, and the runs of which a passage within ``tolerance`` holds one unchanged."""

    def __init__(self, rows: pa.Table, tolerance: float = 0.2, edited_words: int = EDITED_WORDS):
        texts = list(tx.chunks(rows.to_batches(), limit=1 << 40))
        self.ids = rows.column("item_id").combine_chunks() if len(rows) else pa.array([], pa.int64())
        found = [split_words(t) for t in texts]
        self.words = np.concatenate([np.zeros(0, np.uint64), *(f.hashes for f in found)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(f.first) for f in found)])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.item = np.repeat(np.arange(len(sizes)), sizes)
        #: The most edits allowed in each item.
        self.allowed = allowed_edits(sizes, tolerance, edited_words)
        runs = np.where(sizes > 0, np.minimum(self.allowed + 1, sizes), 0)
        item = np.repeat(np.arange(len(sizes)), runs)
        number = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
        start, end = (self.first[item] + n * sizes[item] // runs[item] for n in (number, number + 1))
        length = np.minimum(end - start, RUN_WORDS)
        #: For each length: the runs' hashes in order, their places among the words, and a screen most others stop at.
        self.runs = {}
        everything = tx.Words(self.first[:0], self.first[:0], self.words, np.array([0, len(self.words)]))
        for n in np.unique(length).tolist():
            places = start[length == n]
            keys = tx.grams(everything, n)[0][places]
            order = np.argsort(keys, kind="stable")
            screen = np.zeros(1 << 22, bool)
            screen[keys & np.uint64(len(screen) - 1)] = True
            self.runs[n] = keys[order], places[order], screen


def edit_distances(doc: np.ndarray, low: np.ndarray, high: np.ndarray, bench: Benchmark, item: np.ndarray,
                   width: int) -> np.ndarray:
    """Fewest word edits that turn an item into some run of the words doc[low:high]."""
    columns = low[:, None] + np.arange(width)
    valid = columns < high[:, None]
    window = doc[np.minimum(columns, len(doc) - 1)]
    start, size = bench.first[item], np.diff(bench.first)[item]
    ramp = np.arange(width + 1)
    row = np.zeros((len(item), width + 1), np.int64)
    best = np.zeros(len(item), np.int64)
    for i in range(int(size.max())):
        symbol = bench.words[np.minimum(start + i, len(bench.words) - 1)]
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + ((window != symbol[:, None]) | ~valid), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
        done = size == i + 1
        best[done] = row[done].min(1)
    return best


def matches(texts: tx.Texts, bench: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, edits) of every item found in a text with no more edits than it may have."""
    none = (np.zeros(0, np.int64),) * 3
    found = split_words(texts)
    if not len(found.hashes) or not bench.runs:
        return none
    text = found.text_of()
    pairs = []
    for n, (keys, places, screen) in bench.runs.items():
        key, at = tx.grams(found, n)
        hit = np.flatnonzero(screen[key & np.uint64(len(screen) - 1)])
        left, right = (np.searchsorted(keys, key[hit], side) for side in ("left", "right"))
        count = right - left
        place = places[np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())]
        item, start = bench.item[place], np.repeat(at[hit], count)
        # Where the item's first word would stand in the text.
        pairs.append(np.stack([item, start - (place - bench.first[item]), text[start]], 1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    result = []
    # Items of like length go together, so that one long item doesn't widen the table of many short ones.
    sizes = np.diff(bench.first)[pairs[:, 0]]
    order = np.argsort(sizes, kind="stable")
    pairs, sizes = pairs[order], sizes[order]
    cuts = np.flatnonzero(np.diff(np.log2(np.maximum(sizes, 1)).astype(np.int64)) | np.diff(np.cumsum(2 * sizes) // CELLS)) + 1
    for some in np.split(pairs, cuts) if len(pairs) else []:
        item, begin, where = some.T
        size = np.diff(bench.first)[item]
        allowed = bench.allowed[item]
        slack = allowed + 1
        low = np.maximum(begin - slack, found.first[where])
        high = np.minimum(begin + size + slack, found.first[where + 1])
        edits = edit_distances(found.hashes, low, high, bench, item, int((size + 2 * slack).max()))
        near = edits <= allowed
        result.append(np.stack([where[near], item[near], edits[near]], 1))
    if not result:
        return none
    best = np.concatenate(result)
    best = best[np.lexsort(best.T[::-1])]
    fresh = np.ones(len(best), bool)
    fresh[1:] = (best[1:, :2] != best[:-1, :2]).any(1)
    return tuple(best[fresh].T)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", tolerance: float = 0.2,
               edited_words: int = EDITED_WORDS) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the benchmark items its text holds,
    as (item_id, edits), with at most ``tolerance`` word edits per item word.

    ``benchmark`` has item_id and text. Words ignore case and punctuation; in
    scripts without spaces each character counts as one. Every such passage is
    found. Items of under ``edited_words`` words must occur unchanged. Null items and items
    without words are in no text, and a null text has no leaks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK_BYTES
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item_kind},edits:int>>"
    docs = docs.drop("leaks")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    names = [f"_leaks_{b}" for b in range(blocks)]
    for b, name in enumerate(names):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        docs = docs.mapInArrow(_search(spark.sparkContext.broadcast(Benchmark(part.toArrow(), tolerance, edited_words)), text, name),
                               f"{fields}, {name} {kind}")
        fields += f", {name} {kind}"
    return docs.withColumn("leaks", reduce(F.concat, map(F.col, names))).drop(*names)


def _search(bench, text: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches, text):
            where, item, edits = matches(texts, bench.value)
            values = pa.StructArray.from_arrays([bench.value.ids.take(pa.array(item)), pa.array(edits.astype(np.int32))],
                                                names=["item_id", "edits"])
            offsets = np.searchsorted(where, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                                             names=[*texts.rows.schema.names, name])
    return run


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item it holds, with the number of word edits between them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
