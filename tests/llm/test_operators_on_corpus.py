"""Each operator against a brute-force version, a round trip or held-out accuracy."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (decontamination, importance, licenses, near_duplicates, packing, personal_data, repeats,
                         repetition, sharding, toxicity)
from tessera.llm import text as tx
from tests.llm.conftest import prose

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def without_repeats(rows: list[tuple[int, str]], length: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if data[s:s + length] in seen:
                gone[s:s + length] = [True] * length
            seen.add(data[s:s + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    shared = [prose(s, 40) for s in range(4)]
    rows = []
    for i in range(60):
        part = rng.choice(shared)
        cut = rng.randrange(len(part) // 2)
        rows.append((i, prose(100 + i, rng.randrange(30)) + part[cut:] + rng.choice(["", "é", "zz" * 90, "ab" * 80])))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 100).collect()
    want = without_repeats(rows, 100)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeats_sorted_in_parts_match(spark, monkeypatch):
    """An anchor with more pieces than one part holds: copies are found across parts."""
    monkeypatch.setattr(repeats, "PART_PIECES", 3)
    common = prose(1, 14)
    rows = [(i, prose(50 + i % 17, 6) + common + prose(50 + i, 6)) for i in range(40)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 100).collect()
    assert {r.doc_id: r.n_removed for r in got} == {k: v[1] for k, v in without_repeats(rows, 100).items()}


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]

    def text(toxic: int) -> str:
        found = [rng.choice(words) for _ in range(80)]
        for _ in range(4 * toxic):
            found[rng.randrange(80)] = rng.choice(["nastyone", "nastytwo"])  # stand-ins for insults
        return " ".join(found)

    rows = [(i, text(int(i % 8 == 0)), int(i % 8 == 0), i) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, fold long")
    scored = toxicity.score_toxicity(table.where("doc_id >= 900").select("doc_id", "text"), table.where("doc_id < 900"))
    wrong = [r for r in scored.collect() if (r.score >= 0.5) != (r.doc_id % 8 == 0)]
    assert len(wrong) <= 6


def test_every_word_has_its_own_exact_counts(spark):
    """One word after 3,000 different ones, among more words than any fixed table would keep apart."""
    rows = [(" ".join(f"w{i} common" for i in range(k, k + 100)), int(k % 200 == 0)) for k in range(0, 3000, 100)]
    rows.append(("common w7", 0))
    counted = toxicity.count_words(spark.createDataFrame(rows, "text string, toxic long").repartition(4)).collect()
    assert len(counted) == 3001
    assert max((r.contexts, r.ordinary, r.toxic) for r in counted) == (3000, 1501, 1500)
    assert sum(r.ordinary + r.toxic for r in counted) == 6002


@pytest.mark.parametrize("frequent", [toxicity.FREQUENT, 30])
def test_evidence_compares_the_likelihoods_of_two_models(spark, monkeypatch, frequent):
    """Every word counts, whether its ratio is sent to all tasks or joined, also one that was never counted."""
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    rng = random.Random(3)
    rows = [(i, " ".join(f"{rng.choice('ab' if i % 4 else 'bc')}{int(rng.paretovariate(1))}" for _ in range(30)), int(i % 4 == 0), i)
            for i in range(60)]
    counts, before = [collections.Counter(), collections.Counter()], {}
    for _, text, toxic, fold in rows:
        if fold % toxicity.CALIBRATION_FOLDS:
            found = text.split()
            counts[toxic].update(found)
            for previous, word in zip([None, *found], found):
                before.setdefault(word, set()).add(previous)
    contexts = {w: len(b - {None}) for w, b in before.items()}

    def likelihood(word: str, toxic: int) -> float:
        kept, d = counts[toxic], toxicity.DISCOUNT
        shared = (contexts.get(word, 0) + 1) / (sum(contexts.values()) + len(contexts) + 1)
        left = sum(min(n, d) for n in kept.values()) + 1
        return (max(kept[word] - d, 0) + left * shared) / (sum(kept.values()) + 1)

    def ratio(word: str) -> float:
        ordinary, share = likelihood(word, 0), toxicity.TOXIC_SHARE
        return math.log((1 - share) * ordinary + share * likelihood(word, 1)) - math.log(ordinary)

    table = spark.createDataFrame([*rows, (60, "a1 never seen c1 never", None, 60), (61, "", None, 61)],
                                  "doc_id long, text string, toxic int, fold long")
    got = {r.doc_id: r.evidence for r in toxicity.score_toxicity(table.select("doc_id", "text"), table).collect()}
    for doc_id, text in [*((r[0], r[1]) for r in rows), (60, "a1 never seen c1 never")]:
        assert got[doc_id] == pytest.approx(sum(map(ratio, text.split())) / len(text.split()), abs=1e-9)
    assert got[61] == pytest.approx(math.log(1 - toxicity.TOXIC_SHARE)) and len(got) == 62


def test_personal_data_matches_patterns(spark, sf001, texts):
    def spans(text: str) -> str:
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if max(map(int, m.group().split("."))) <= 255]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(c) for c in reversed(m.group()) if c.isdigit()]
            total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
            if 13 <= len(digits) <= 19 and total % 10 == 0:
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                  if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
        return ",".join("{}:{}:{}".format(*s) for s in found)

    for r in personal_data.personal_data(spark, sf001).collect():
        assert r.base_sha256 == hashlib.sha256(spans(texts[r.doc_id]).encode()).hexdigest(), r.doc_id


def test_random_field_adds_secrets_and_redaction_hides_them(spark):
    # A made-up token and address.
    text = 'Élan wrote token = "5d190bd7c06284de91015a36974748794293dd8a" to a.b@example.org in 2019'
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert hidden == {1: 'Élan wrote token = "[secret]" to [email] in 2019', 2: None}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 8)  # large groups are cut into parts
    rng = random.Random(9)
    rows = []
    for i in range(150):
        words = prose(i % 5, 120).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    links = [sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for a in sets]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == dict(enumerate(links))
    assert sum(r.first for r in got) == len({r.class_id for r in got})


def test_licenses_match_brute_force(spark, sf001, texts):
    fold = str.maketrans(licenses.UPPER, licenses.LOWER)
    for r in licenses.license_mentions(spark, sf001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(fold))
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))


def test_edited_notice_is_found_on_neighbouring_diagonals(spark):
    text = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels) == ("", "notice-mit") and 0.75 <= row.score < 1


def ordered_pairs(words: list[str], notice: list[str], drift: int) -> int:
    """The most word pairs of a notice that a text has in order, near one diagonal: the plain table of a common subsequence."""
    text, wanted = list(zip(words, words[1:])), list(zip(notice, notice[1:]))
    best = 0
    for middle in {i - j for i, a in enumerate(text) for j, b in enumerate(wanted) if a == b}:
        row = [0] * (len(wanted) + 1)
        for i, a in enumerate(text):
            new = [0]
            for j, b in enumerate(wanted):
                match = row[j] + 1 if a == b and abs(i - j - middle) <= drift else 0
                new.append(max(match, row[j + 1], new[j]))
            row = new
        best = max(best, row[-1])
    return best


def test_licence_notices_match_plain_alignment(spark):
    """Made-up edits of notices: words dropped, added, repeated, moved or scattered."""
    rng, texts = random.Random(3), []
    for label, notice in licenses.NOTICES:
        words = notice.split()
        scattered = [w for a, b in zip(words, words[1:]) for w in (a, b, "filler")]
        swapped = words[len(words) // 2:] + words[:len(words) // 2]
        texts += [words, scattered, swapped, words + prose(2, 30).split() + words[::-1]]
        for share in (0.05, 0.1, 0.2):
            edited = [v for w in words for v in rng.choice([[], ["new"], [w, "new"], [w, w]] if rng.random() < share else [[w]])]
            texts.append(prose(1, 9).split() + edited + prose(2, 9).split())
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(docs).collect()}
    named = 0
    for i, text in enumerate(texts):
        for label, notice in licenses.NOTICES:
            pairs = len(notice.split()) - 1
            chain = ordered_pairs(text, notice.split(), math.ceil(0.15 * pairs))
            assert (label in found[i]) == (chain >= math.ceil(0.75 * pairs)), (label, i, chain, pairs)
            named += label in found[i]
    assert named > len(licenses.NOTICES)
    assert all(label not in found[7 * n + 1] for n, (label, _) in enumerate(licenses.NOTICES))


def test_repetition_metrics_match_brute_force(spark, sf001, texts):
    for r in repetition.repetition_rules(spark, sf001).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_repeat_lengths_match_brute_force():
    rng = np.random.default_rng(2)
    symbols, text = rng.integers(0, 3, 300).astype(np.uint64), np.repeat(np.arange(3), 100)
    got = repetition.repeat_lengths(symbols, text, 2)
    for i in range(300):
        end, best = (i // 100 + 1) * 100, 0
        for j in range(i // 100 * 100, end):
            n = 0
            while j != i and max(i, j) + n < end and symbols[i + n] == symbols[j + n]:
                n += 1
            best = max(best, n)
        assert got[i] == (best if best >= 2 else 0)


def test_edited_benchmark_passages_are_found(spark, sf001):
    rng = random.Random(4)
    items = {r.item_id: WORD.findall(r.text.lower()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    rows = []
    for n, (item, words) in enumerate(items.items()):
        words = list(words)
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "changed"
        rows.append((n, f"{prose(n, 30)} {' '.join(words)} {prose(n + 1, 30)}", item))
    rows.append((len(rows), prose(77, 400), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).collect()
    hits = sum(r.item in [x.item_id for x in r.leaks] for r in found if r.item is not None)
    assert hits >= 0.95 * len(items)
    assert all(not r.leaks for r in found if r.item is None)


def test_long_and_short_items_are_verified_alike():
    short, long = prose(3, 12), prose(4, 2000)
    bench = decontamination.Benchmark(pa.table({"item_id": [1, 2], "text": [short, long]}))
    docs = pa.RecordBatch.from_pydict({"text": [f"{prose(5, 50)} {short}", long.replace("elm", "yew"), prose(6, 900)]})
    (texts,) = tx.chunks([docs])
    text, item, edits = decontamination.matches(texts, bench)
    assert (text.tolist(), item.tolist()) == ([0, 1], [0, 1])
    assert edits.tolist() == [0, sum("elm" in w for w in long.split())]


@pytest.mark.parametrize("size, edited_words", [(1, 8), (3, 8), (7, 8), (8, 8), (9, 8), (10, 8), (12, 8), (15, 8), (20, 8),
                                                (40, 8), (4, 5), (5, 5), (7, 5)])
def test_every_passage_within_the_tolerance_is_found(size, edited_words):
    """Unedited and with as many edits as allowed, at every place in the text."""
    rng = random.Random(size)
    items = [[f"q{size}x{k}y{i}" for i in range(size)] for k in range(60)]
    bench = decontamination.Benchmark(pa.table({"item_id": range(60), "text": [" ".join(w) for w in items]}),
                                      edited_words=edited_words)
    allowed, texts = size // 5 if size >= edited_words else 0, []
    for k, words in enumerate(items + items):
        words = list(words)
        for at in sorted(rng.sample(range(size), allowed if k < 60 else 0), reverse=True):
            words[at:at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
        texts.append(f"{prose(k, k % 9)} {' '.join(words)} {prose(k + 1, 20)}")
    (chunk,) = tx.chunks([pa.RecordBatch.from_pydict({"text": texts})])
    text, item, edits = decontamination.matches(chunk, bench)
    assert list(zip(text, item)) == [(k, k % 60) for k in range(120)]
    assert edits.max() <= allowed and not edits[60:].any()


def test_passages_without_spaces_are_found():
    item = "春の海ひねもすのたりのたりかな"
    bench = decontamination.Benchmark(pa.table({"item_id": [1], "text": [item]}))
    texts = [f"昔の人は{item}と詠んだ", f"昔の人は{item.replace('海', '川')}と詠んだ", "昔の人は川を見た"]
    (chunk,) = tx.chunks([pa.RecordBatch.from_pydict({"text": texts})])
    text, _, edits = decontamination.matches(chunk, bench)
    assert (text.tolist(), edits.tolist()) == ([0, 1], [0, 1])


def test_shards_are_exact_and_gapless(spark, sf001, texts):
    rows = sharding.shard_documents(spark, sf001, 7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_selection_prefers_good_texts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = importance.quality_selection(spark, sf001)
    assert rows.where("selected").count() == round(0.9 * rows.count())
    share = {r.quality: r.share for r in rows.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("selected").cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.5


def test_equal_rows_are_drawn_one_by_one(spark):
    rows = spark.range(3000).selectExpr("CAST(NULL AS LONG) AS doc_id", "'' AS text")
    weighed = importance.importance(rows, rows.limit(0), share=0.5)
    assert weighed.where("selected").count() == 1500


def test_packed_pieces_round_trip(spark, sf001, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed_documents(spark, sf001).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[s:s + 4096] for s in range(0, len(ids), 4096)]
        assert sorted(by_doc[doc_id]) == [(k, 4096 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(by_sequence) <= 1.01 * sum(r.length for r in rows) / 4096 + 1


def test_markers_in_texts_round_trip():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts with the tokenizer's markers between, beside and inside words, and cut off at a text's end.
    texts = ["one <|endoftext|> two", "a<|endoftext|>b don<|startoftext|>'t", "<<|endoftext|>>!! é<|endoftext|><|endoftext|>é",
             "<|ENDOFTEXT|> <|endof text|>", "cut <|endof", "text|> off", "", "<|startoftext|>", "plain words, don't"]
    (chunk,) = tx.chunks([pa.RecordBatch.from_pydict({"text": texts})])
    ids, first = packing.WordTokenizer(path)(chunk)
    encoder = Tokenizer.from_file(path)
    want = [[*encoder.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == want
