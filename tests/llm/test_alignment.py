"""Token alignment against whole texts encoded by the tokenizers themselves."""

import collections
import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tessera.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = alignment.byte_level_alphabet()

    def groups(text):
        """The groups of one text, or none if its tokens don't spell it."""
        if not text:
            return []
        whole = (" " + text).encode()
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [(i, b.id_to_piece(i)) for i in ids_b]
        bytes_b = [bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return []
        out, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(ids_a) or j < len(ids_b):
            if at_a <= at_b and i < len(ids_a):
                out[-1][0].append(ids_a[i])
                at_a += len(bytes_a[i])
                i += 1
            else:
                out[-1][1].append(ids_b[j])
                at_b += len(bytes_b[j])
                j += 1
            if at_a == at_b and out[-1][1]:
                out.append(([], []))
        return out[:-1]

    return groups


def check(rows, docs, groups):
    found = {i: groups(t) for i, t in rows}
    counts = collections.Counter((g[0][-1], g[1][-1]) for gs in found.values() for g in gs)
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {}
    for i, gs in found.items():
        links = [(g[0][-1], g[1][-1]) for g in gs]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in gs)
        want[i] = (sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs), len(links),
                   sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
                   hashlib.sha256(text.encode()).hexdigest() if gs else "")
    assert {r.doc_id: tuple(r[1:]) for r in alignment.align_tokens(docs, *PATHS).collect()} == want


def test_alphabet_is_the_tokenizers_own():
    text = "aé\n\x00ÿ日 \x7f\xad"
    spelled = {b: c for c, b in alignment.byte_level_alphabet().items()}
    assert len(spelled) == 256 and decoders.ByteLevel().decode([spelled[b] for b in text.encode()]) == text


def test_given_documents_match_whole_texts(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.collect()], docs, plain)


def test_random_texts_match(spark, monkeypatch, plain):
    """White space of all kinds, markers, signs that B writes for a space, and most links too rare for the table in memory."""
    monkeypatch.setattr(alignment, "FREQUENT", 30)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", " ", "　", " ", " ", "\x1c", "\x85", "\r\n", "the", "naïve", "它们",
             "don't", "'s", "<s>", "<|endoftext|>", "▁", "é", "é", "́", "”", "1234", "%", "\x00",
             "\U0001f642", "<0x41>", "xylophonically", "</s>", "..."]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", ""]) for _ in range(rng.randrange(14)))) for i in range(1500)]
    rows += [(2000, None), (2001, "a" * 3000), (2002, " "), (2003, "日" * 2000)]
    check(rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(4), plain)


def test_odd_rows(odd_documents, no_documents):
    got = alignment.align_tokens(odd_documents, *PATHS).collect()
    assert len(got) == odd_documents.count()
    assert {tuple(r[1:]) for r in got if r.doc_id in (3, 4)} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.align_tokens(no_documents, *PATHS).count() == 0
