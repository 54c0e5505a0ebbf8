"""Word-run CRCs and the resampling of documents, against plain versions of both."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.crc import crc32
from tessera.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_resample(rows, target, longest=1, buckets=10_000, percent=10, least=20, seed=2024):
    def features(text):
        words = WORD.findall((text or "").translate(CAPITALS))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    raw, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((raw, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for b in features(text)[1]:
                counts[b] += 1
    big_s, big_t = sum(raw), sum(wanted)
    out, pool = {}, []
    for doc_id, text in rows:
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (big_s + buckets) / ((raw[b] + 1) * (big_t + buckets))))
                for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n_words >= least:
            pool.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(pool)[:percent * len(pool) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_crc_of_ranges():
    rng = random.Random(4)
    data = bytes(rng.randrange(256) for _ in range(5000))
    spans = [(a, a + n) for n in [*range(1, 200), 256, 1000, 4999] for a in (0, rng.randrange(5001 - n))]
    starts, ends = np.array(spans).T
    assert crc32(np.frombuffer(data, np.uint8), starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def test_given_documents_match_the_plain_version(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_resample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert {r[0]: tuple(r[1:]) for r in resample(docs, target).collect()} == want
    assert sum(v[3] is not None for v in want.values()) > 50


def test_longer_runs_and_other_sizes(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["Élan", "b2B", "ÄÖ", "naïve", "x" * 150, "日本語", "--", "it's"]) for _ in range(rng.randrange(12)))
             for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    target = spark.createDataFrame([("élan b2b naïve",), (None,)], "text string")
    got = resample(docs, target, longest=3, buckets=500, percent=30, least_words=4, seed=7).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_resample(list(enumerate(texts)), ["élan b2b naïve", None], 3, 500, 30, 4, 7)


def test_odd_rows(spark, odd_documents, no_documents):
    target = spark.createDataFrame([("alder birch",)], "text string")
    got = resample(odd_documents.withColumn("rank", F.lit("x")), target, percent=50).collect()
    assert len(got) == odd_documents.count()
    assert {(r.n_features, r.weight) for r in got if r.doc_id in (3, 4, 10)} == {(0, 0)}
    ranks = sorted(r.rank for r in got if r["rank"] is not None)
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == sum(r.n_features >= 20 for r in got) // 2
    assert resample(no_documents, target).count() == 0
    assert resample(odd_documents, target.where("false")).count() == len(got)
