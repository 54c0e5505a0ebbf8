"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is counted on toxic texts, one on ordinary texts. Both discount their
word counts and interpolate them with the same continuation counts (after how
many different words a word occurs), so that an expression rare in one class is
smoothed by what both have seen. Most words of a toxic text are ordinary ones, so
its likelihood is that of a mixture: each word comes from the toxic model with
probability TOXIC_SHARE, else from the ordinary one. The difference of the two
log-likelihoods, over all words and divided by their number, is the evidence;
a curve fitted on labelled texts kept apart turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.session import checkpoint_dir, ship_package
from tessera.sources.tables import read_table

DISCOUNT = 0.75
#: Share of a toxic text's words that the toxic model explains.
TOXIC_SHARE = 0.02
#: One of so many labelled texts is kept from the counts to calibrate the score.
CALIBRATION_FOLDS = 5
#: Word pairs are counted in cells: parts by the word, times parts by the word before it, so that no word is one task's work.
WORD_PARTS, BEFORE_PARTS = 64, 16
#: Words a task holds before it sends its counts on.
HELD_WORDS = 4 << 20
#: Words that make up at least one part in so many of the labelled text, hence at most so many words, are sent to
#: every task; all others are joined with the model.
FREQUENT = 1 << 22

#: Bytes of a pair in a block: two hashes and two counts.
PAIR_BYTES = 24


def _add_up(word: np.ndarray, before: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts (one row per class)."""
    order = np.lexsort((before, word))
    word, before = word[order], before[order]
    heads = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])]))
    return word[heads], before[heads], np.add.reduceat(counts[:, order], heads, axis=1)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's word pairs with their counts in both classes, a compressed block
    for each cell. The word before a text's first one is 0."""
    held, size = [], 0

    def blocks() -> pa.RecordBatch:
        word, before, counts = _add_up(*(np.concatenate(x, -1) for x in zip(*held)))
        cell = (word % np.uint64(WORD_PARTS) * np.uint64(BEFORE_PARTS) + before % np.uint64(BEFORE_PARTS)).astype(np.int32)
        order = np.argsort(cell, kind="stable")
        cells, first = np.unique(cell[order], return_index=True)
        packed, sizes = [], np.diff(np.append(first, len(cell)))
        for start, n in zip(first.tolist(), sizes.tolist()):
            at = order[start:start + n]
            raw = b"".join(c.tobytes() for c in (word[at], before[at], *counts[:, at].astype("<u4")))
            packed.append(pa.compress(raw, "zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sizes), pa.array(packed, pa.binary())],
                                          names=["cell", "pairs", "block"])

    for texts in tx.chunks(batches):
        found = tx.words(texts)
        if not len(found.hashes):
            continue
        before = np.concatenate([np.zeros(1, np.uint64), found.hashes[:-1]])
        before[found.first[:-1][np.diff(found.first) > 0]] = 0
        toxic = texts.rows.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[found.text_of()]
        held.append((found.hashes, before, np.stack([1 - toxic, toxic])))
        size += len(before)
        if size >= HELD_WORDS:
            yield blocks()
            held, size = [], 0
    if held:
        yield blocks()


def _count_words(table: pa.Table) -> pa.Table:
    """Counts of the words in one cell, and how many different words stand before each."""
    parts = []
    for n, block in zip(table["pairs"].to_pylist(), table["block"].to_pylist()):
        raw = pa.decompress(block, n * PAIR_BYTES, "zstd", asbytes=True)
        word, before = np.frombuffer(raw, "<u8", 2 * n).reshape(2, n)
        parts.append((word, before, np.frombuffer(raw, "<u4", offset=16 * n).reshape(2, n).astype(np.int64)))
    word, before, counts = _add_up(*(np.concatenate(x, -1) for x in zip(*parts)))
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    ordinary, toxic = np.add.reduceat(counts, heads, axis=1)
    contexts = np.add.reduceat((before != 0).astype(np.int64), heads)
    return pa.table({"word": tx.column(word[heads]), "ordinary": ordinary, "toxic": toxic, "contexts": contexts})


def count_words(labelled: DataFrame) -> DataFrame:
    """For every distinct word of ``labelled`` (text, toxic): its hash, its count in
    each class, and the number of different words it follows."""
    return (labelled.select("text", "toxic").mapInArrow(_count_pairs, "cell int, pairs long, block binary")
            .groupBy("cell").applyInArrow(_count_words, "word long, ordinary long, toxic long, contexts long")
            .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "contexts"))))


def compare_words(counted: DataFrame) -> tuple[DataFrame, float]:
    """For every counted word, by how much it makes a text likelier toxic than
    ordinary (``ratio``, a difference of log-likelihoods) and its share of all
    words (``share``); and the ratio of a word never counted."""
    total = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("ordinary", "toxic", "contexts")), F.count("*"),
                        *(F.coalesce(F.sum(F.least(c, F.lit(DISCOUNT))), F.lit(0.0)) for c in ("ordinary", "toxic"))).first()
    # Each model keeps room for one unknown word, which follows no word so far.
    shared = (F.col("contexts") + 1) / F.lit(float(total[2] + total[3] + 1))
    ordinary, toxic = ((F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + F.lit(total[4 + i] + 1) * shared) / F.lit(total[i] + 1.0)
                       for i, c in enumerate(("ordinary", "toxic")))
    unknown = (total[5] + 1) / (total[1] + 1) / ((total[4] + 1) / (total[0] + 1))
    return (counted.select("word", F.log(1 - TOXIC_SHARE + TOXIC_SHARE * toxic / ordinary).alias("ratio"),
                           ((F.col("ordinary") + F.col("toxic")) / F.lit(total[0] + total[1] + 1.0)).alias("share")),
            float(np.log(1 - TOXIC_SHARE + TOXIC_SHARE * unknown)))


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent words in order of their hashes, and their ratios."""
    table = words.where(F.col("share") >= 1 / FREQUENT).select("word", "ratio").toArrow()
    word, ratio = table["word"].to_numpy().view(np.uint64), table["ratio"].to_numpy()
    order = np.argsort(word)
    # The last entry is no word; it keeps every search inside the table.
    return np.append(word[order], np.uint64(0)), np.append(ratio[order], 0.0)


def _evidence(rows: DataFrame, words: DataFrame, unknown: float, frequent, text: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of every row, and ``evidence``: the mean ratio of the
    text's words. A text without words has the lowest there is."""
    names = [f"_kept_{i}" for i in range(len(kept))]
    rows = rows.select(F.col(text).alias("text"), F.monotonically_increasing_id().alias("_row"),
                       *(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ratio = frequent.value
        for texts in tx.chunks(batches):
            found = tx.words(texts)
            distinct, place = np.unique(found.hashes, return_inverse=True)
            at = np.searchsorted(table[:-1], distinct)
            known = (table[at] == distinct) & (at < len(table) - 1)
            owner, n = found.text_of(), np.diff(found.first)
            summed = np.bincount(owner, np.where(known, ratio[at], 0.0)[place], len(texts))
            mean = np.where(n > 0, summed / np.maximum(n, 1), np.log(1 - TOXIC_SHARE))
            rest = np.flatnonzero(~known[place])
            owner, word = owner[rest], found.hashes[rest]
            owner, word, times = _add_up(owner, word, np.ones((1, len(rest)), np.int64)) if len(rest) else (owner, word, rest[None])
            # Each text has a row of its own, which carries the columns and what its frequent words add.
            ids = texts.rows.column("_row").to_numpy()
            none = pa.nulls(len(owner), pa.int64())
            columns = pa.chunked_array([pa.array(np.arange(len(texts))), none]).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids, ids[owner]])),
                 tx.column(np.concatenate([tx.mix(ids.astype(np.uint64)), word])),
                 pa.array(np.concatenate([np.zeros(len(texts)), times[0] / n[owner]])),
                 pa.chunked_array([pa.array(mean), none.cast(pa.float64())]).combine_chunks(),
                 *(texts.rows.column(n).take(columns) for n in names)], names=["_row", "word", "part", "mean", *names])

    fields = ", ".join(["_row long, word long, part double, mean double",
                        *(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)])
    ratio = F.coalesce("mean", F.col("part") * F.coalesce("ratio", F.lit(unknown)))
    return (rows.mapInArrow(find, fields).join(words.select("word", "ratio"), "word", "left").groupBy("_row")
            .agg(F.sum(ratio).alias("evidence"), *(F.first(n, ignorenulls=True).alias(n) for n in names))
            .select(*(F.col(n).alias(c) for c, n in zip(kept, names)), "evidence"))


def _calibrate(bins: list, step: float) -> tuple[float, float]:
    """Logistic curve through (bin of evidence, label, count) rows, by Newton steps with a slight ridge."""
    if not bins:
        return 1.0, -3.0
    x, y, n = (np.array(v, float) for v in zip(*bins))
    # Between the classes' real odds and equal ones: a missed toxic text costs more than a false alarm.
    x, n = x * step, n / np.sqrt(np.bincount(y.astype(int), n, 2)[y.astype(int)] * n.sum())
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 1e-4 * w
        w -= np.linalg.solve((design * (n * p * (1 - p) + 1e-9)[:, None]).T @ design + 1e-4 * np.eye(2), gradient)
    return float(w[0] / scale), float(w[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", kept: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``evidence`` to every row
    of ``docs``, with the columns ``kept`` (all).

    ``labelled`` has ``text``, ``toxic`` (0, 1; other values and null are
    ignored) and ``fold`` (a whole number that spreads rows evenly). All its
    rows are counted, and every distinct word has counts of its own. A null or
    empty text scores as one without evidence. The model stays in Spark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    labelled = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("long").alias("toxic"), "fold")
    apart = F.pmod("fold", F.lit(CALIBRATION_FOLDS)) == 0
    words, unknown = compare_words(count_words(labelled.where(~apart)).checkpoint())
    frequent = spark.sparkContext.broadcast(_frequent(words))

    # On a log scale, from what a text of ordinary words alone has.
    scale = F.log1p(1000 * F.greatest(F.col("evidence") - float(np.log(1 - TOXIC_SHARE)), F.lit(0.0)))
    step = 1e-2
    bins = (_evidence(labelled.where(apart), words, unknown, frequent, "text", ["toxic"])
            .groupBy(F.round(scale / step).cast("long").alias("bin"), "toxic").count())
    slope, offset = _calibrate([tuple(r) for r in bins.collect()], step)

    kept = [c for c in kept or docs.columns if c not in ("score", "evidence")]
    power = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), scale * slope + offset))
    return _evidence(docs, words, unknown, frequent, text, kept).select(
        *(f"`{c}`" for c in kept), (1 / (1 + F.exp(-power))).alias("score"), "evidence")


def toxic_documents(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document. A third of the ids (by CRC-32) is held out:
    its labels are never read, so that the scores there can be judged."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    crc = F.crc32(F.col("doc_id").cast("string"))
    held_out = F.coalesce(crc % 3 == 1, F.lit(False))
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~held_out)
    # Labels grow with the documents: always a sort-merge join, so that small and large corpora run alike.
    labelled = docs.where(~held_out).join(labels.hint("merge"), "doc_id").withColumn("fold", F.xxhash64("doc_id"))
    scored = score_toxicity(docs, labelled, kept=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
