"""Quality rules on repetition, measured with suffix arrays.

Each text's words are put in suffix order; longest-common-prefix values of
neighbours give the maximal repeated substrings. The union of their spans and
the longest of them, as shares of the text, decide whether a text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm import text as tx
from tessera.session import ship_package
from tessera.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

METRICS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean",
           "repeated_words": "long", "longest_repeat": "long"}


def repeat_lengths(symbols: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """For every position, the length of the longest substring that starts there
    and occurs elsewhere in the same text, or 0 below ``shortest`` symbols.

    Suffix ranks are found by prefix doubling over all texts at once; ranks of
    each doubling are kept to read off common prefixes of neighbours.
    """
    n = len(symbols)
    result = np.zeros(n, np.int64)
    if n < 2:
        return result
    rank = _ranks(tx.mix(symbols + text.astype(np.uint64) * np.uint64(tx.BASES[0])))
    levels, width = [rank], 1
    while rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-width] = np.where(text[:-width] == text[width:], rank[width:] + 1, 0)
        rank = _ranks(rank * (n + 1) + after)
        levels.append(rank)
        width *= 2
        if width >= n:
            break
    order = np.argsort(rank, kind="stable")
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[live], right[live]
    size = np.zeros(len(live), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b, step = left + size, right + size, 1 << level
        inside = np.maximum(a, b) + step <= n
        same = np.zeros(len(live), bool)
        at = np.flatnonzero(inside)
        # Equal ranks mean equal substrings of one text; near a text's end ranks are unique.
        same[at] = levels[level][a[at]] == levels[level][b[at]]
        size += same * step
    common[live] = size
    best = np.zeros(n, np.int64)
    best[order[:-1]] = common
    best[order[1:]] = np.maximum(best[order[1:]], common)
    result[best >= shortest] = best[best >= shortest]
    return result


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    found = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
    return rank


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Positions 0 to n - 1 that lie in at least one span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def measure(texts: tx.Texts, shortest: int, most_covered: float, most_longest: float) -> dict[str, np.ndarray]:
    n = len(texts)
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[texts.offsets])
    found = tx.words(texts, ~tx.SPACE, fold=False)
    text, count = found.text_of(), np.diff(found.first)
    per_text = lambda at: np.bincount(text[at], minlength=n)

    # Lines end at each line feed and at the text's end; those with a word count.
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.concatenate([starts[1:], texts.offsets[-1:]])
    line_text = tx.crossing(texts, np.minimum(starts, max(len(texts.data) - 1, 0)))
    broken = np.isin(ends - 1, breaks)
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, line_text = starts[has_word], (ends - broken)[has_word], line_text[has_word]
    lines = tx.SubstringHashes(texts.data)(starts, ends)
    distinct = np.unique(np.stack([line_text.astype(np.uint64), lines]), axis=1)[0].astype(np.int64) \
        if len(lines) else np.zeros(0, np.int64)
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n)

    windows, at = tx.grams(found, 3)
    keys = tx.mix(windows + text[at].astype(np.uint64) * np.uint64(tx.BASES[0]))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = per_text(covered(again, np.full(len(again), 3), len(text)))

    lengths = repeat_lengths(found.hashes, text, shortest)
    spans = np.flatnonzero(lengths)
    in_repeat = per_text(covered(spans, lengths[spans], len(text)))
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text[spans], lengths[spans])

    failed = (count < 50) | (100 * repeated > 50 * count)
    return {"n_words": count, "word_chars": total(~tx.SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
            "n_symbols": total(SYMBOLS[texts.data]), "n_dup_lines": dup_lines, "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": ~failed & (in_repeat <= most_covered * count) & (longest <= most_longest * count),
            "repeated_words": in_repeat, "longest_repeat": longest}


def measure_repetition(docs: DataFrame, text: str = "text", shortest: int = 8, most_covered: float = 0.4,
                       most_longest: float = 0.25) -> DataFrame:
    """Add the metrics and the verdict ``kept`` to every row of ``docs``.

    A text fails with under 50 words, with over half of its words in repeated
    three-word windows, with more than ``most_covered`` of its words in repeats
    of ``shortest`` words or more, or with one repeat longer than
    ``most_longest`` of it. A null text has no words and fails. Columns of
    ``docs`` named like a metric are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*METRICS)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        *(f"{name} {kind}" for name, kind in METRICS.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches, text):
            found = measure(texts, shortest, most_covered, most_longest)
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, *(pa.array(found[k]) for k in METRICS)],
                                             names=[*texts.rows.schema.names, *METRICS])

    return docs.mapInArrow(run, fields)


def repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition metrics and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return measure_repetition(docs).drop("text")
