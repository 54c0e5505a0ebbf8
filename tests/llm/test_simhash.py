"""SimHash fingerprints and their components against plain versions of both."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tessera.llm import simhash
from tessera.llm import text as tx
from tests.llm.conftest import prose

CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
    runs = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))]
    hashes = [xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest id reachable, for a dictionary of ids and fingerprints."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    component = {}
    for i in ids:
        if i in component:
            continue
        component[i], queue = i, [prints[i]]
        while queue:
            near = np.flatnonzero(np.bitwise_count(values ^ np.uint64(queue.pop())) <= 4)
            new = [ids[k] for k in near if ids[k] not in component]
            component.update(dict.fromkeys(new, i))
            queue += [prints[k] for k in new]
    return component


def check(rows, docs):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_components(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    return want


def test_given_documents_match_the_plain_version(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = check([(r.doc_id, r.text) for r in docs.collect()], docs)
    assert sum(i != c for i, c in want.items()) > 50


def fingerprint_links(values):
    table = pa.record_batch([pa.array([v - (v >> 63 << 64) for v in values], pa.int64())], names=["fingerprint"])
    dealt = pa.Table.from_batches(simhash._deal([table])).sort_by("key")
    found = pa.Table.from_batches(simhash._meet(dealt.to_batches(10_000))).to_pylist()
    return {frozenset((r["node"] % 2**64, r["root"] % 2**64)) for r in found}


@pytest.mark.parametrize("variants", [1 << 22, 1 << 8])
def test_links_join_just_what_differs_in_four_bits(monkeypatch, variants):
    """Fingerprints 1 to 6 bits from others, in any bits, and a cluster that shares most of them."""
    monkeypatch.setattr(simhash, "VARIANTS", variants)
    rng = random.Random(variants)
    values = set()
    for _ in range(60):
        v = rng.getrandbits(64)
        values.add(v)
        for bits in range(1, 7):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(10) for b in range(30, 40)}
    links = fingerprint_links(values)
    assert all((a ^ b).bit_count() <= 4 for a, b in map(tuple, links))

    reach = {v: v for v in values}

    def root(v):
        while reach[v] != v:
            v = reach[v]
        return v
    for a, b in map(tuple, links):
        reach[root(a)] = root(b)
    listed = sorted(values)
    assert all(root(a) == root(b) for i, a in enumerate(listed) for b in listed[:i] if (a ^ b).bit_count() <= 4)


def test_hashes_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES", 7)
    listed = [prose(1, 30), "", "two words", prose(2, 5), prose(3, 11)]
    [texts] = tx.chunks([pa.record_batch([pa.array(listed)], names=["text"])])
    assert simhash.fingerprints(texts).tolist() == [plain_fingerprint(t) for t in listed]


def test_short_long_and_repeated_texts(spark):
    rows = [(1, "one"), (2, "ONE  "), (3, None), (4, ""), (5, " \t\n"), (6, "a b c"), (7, "A\x0bB\x0cc"), (8, "Écru écru É"),
            (9, prose(3, 5000)), (10, prose(3, 5000) + " end"), (11, "x " * 400), (12, "  　 a b")]
    check(rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(4))


def test_odd_rows(spark, odd_documents, no_documents):
    got = simhash.fingerprint_components(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {3}
    assert {r.component_id for r in got if r.doc_id in (1, 2)} == {1}
    assert simhash.fingerprint_components(no_documents).count() == 0
