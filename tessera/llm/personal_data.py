"""Personal data and secrets in text: exact patterns, and a conditional random
field for what has no fixed pattern.

The patterns find e-mail addresses, IP addresses, card and international phone
numbers. A linear-chain conditional random field over word shapes adds phone
numbers written without a country code and secrets such as access tokens. It is
trained from a small labelled table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm import text as tx
from tessera.session import ship_package
from tessera.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match can't start inside a run of digits, so the look-behind only saves retries.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Labelled examples, all made up: [kind words] marks an entity.
EXAMPLES = """
call me on [phone 555-0134] after lunch
my number is [phone (020) 7946 0958] or ask at the desk
phone [phone 0171 555 0199] for a table
tel [phone 555-0182] mon to fri
tel. [phone 030-5550-123] in the morning
reach us at [phone 555 0117] today
text [phone (415) 555-0143] to join
fax [phone 020-7946-0018] attention sales
mobile [phone 0770 090 0461] only evenings
token = " [secret 04dfaab91e8f5579687d33eeaaf9ac699e1188f9] " in the log
token = " [secret c93fb8ae1d20475596be8aa2140dc6ff13579bd0] " was found
token = " [secret 1f0e9d8c7b6a59483726150413fe2dcb3aa99b87] " and then
api key [secret 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b] do not share
api_key = [secret Zx81kQ0mPp47sLw2Ty63Rb9e] for tests
secret [secret k3y9Xw72LmQ8vB41nT60pR5s] stored
password = [secret hunter2Fox91] changed
password [secret Tr0ub4dor3x] expired
key = " [secret AB12CD34EF56AB78CD90EF12AB34CD56] " rotated
the order 4520117735019916 was sent
number 9807915762804490 in the list
invoice 20231177 of may is paid
in 2019 there were 14 of them
on 2021-04-17 at 10:35 we met
version 3 of the text
licensed under cc by-nc 4.0
the apache license version 2.0 holds
page 12 of 300 in volume 7
it cost 1,250.00 in total
chapter 4 section 12.3 line 88
between 1914 and 1918 many left
the score was 3-2 at 90 minutes
a b2b firm with 250 people
commit 9f86d08 fixed it
room 101 on floor 4
isbn 978-3-16-148410-0 in print
from 10.0.0.1 to 10.0.0.9 inside
3 4 5 6 7 8 9 in a row
10 20 30 40 50 60 a table
192 168 33 12 55 71 counts
the model x200 has 16 ports
highway 66 is 3940 km long
born 12.05.1987 in town
5551234567890123 7784848164401329 two numbers
"""


def split_token(token: str) -> tuple[int, int]:
    """Start and end of a token without the punctuation around it."""
    start = len(token) - len(token.lstrip("\"'([{<,;:!?.#$%&*|="))
    end = len(token.rstrip("\"')]}>,;:!?.#$%&*|="))
    return (start, end) if start < end else (0, len(token))


def features(token: str, before: str, before2: str) -> list[str]:
    """Word-shape features of a token that holds a digit, and the words before it."""
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", token[:80])))
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    mixed = "mixed" if letters and digits else "digits"
    blocks = re.sub(r"[0-9]", "9", token) if not letters and len(token) < 15 else mixed
    clean = lambda w: w.lower().strip("\"'([{<,;:!?.") or w
    return ["bias", f"{mixed} {min(len(token), 40) // 4}", f"blocks {blocks}",
            f"shape {shape if len(shape) < 9 else mixed + ' long'}", f"digits {min(digits, 17)} {mixed}",
            f"before {clean(before)}", f"before2 {clean(before2)}", f"after digits {any(c.isdigit() for c in before)}"]


class ChainModel:
    """A linear-chain conditional random field: 0 is "nothing", then ``kinds``.

    Only tokens with a digit can be anything but "nothing", so a text falls
    into independent chains, the runs of such tokens, and decoding these is
    exact for the whole text.
    """

    def __init__(self, examples: str, kinds: tuple[str, ...] = ("phone", "secret"), steps: int = 300,
                 rate: float = 0.5, ridge: float = 0.01):
        self.kinds = kinds
        chains = []
        for line in examples.strip().splitlines():
            tokens, labels, kind = [], [], 0
            for part in line.split():
                if part[0] == "[" and part[1:] in kinds:
                    kind = 1 + kinds.index(part[1:])
                    continue
                tokens.append(part[:-1] if kind and part[-1] == "]" else part)
                labels.append(kind)
                kind = 0 if part[-1] == "]" else kind
            chains += [([f for f, _ in c], np.array([y for _, y in c])) for c in self._chains(tokens, labels)]
        self.index: dict[str, int] = {}
        for found, _ in chains:
            for names in found:
                for name in names:
                    self.index.setdefault(name, len(self.index))
        size = 1 + len(kinds)
        self.weights, self.moves = np.zeros((len(self.index), size)), np.zeros((size, size))
        for _ in range(steps):
            up, up_moves = -ridge * self.weights, -ridge * self.moves
            for found, labels in chains:
                scores = self.scores(found)
                single, pairs = self._expected(scores)
                for names, p, y in zip(found, single, labels):
                    at = [self.index[n] for n in names]
                    up[at] -= p / len(chains) * 8
                    up[at, y] += 8 / len(chains)
                up_moves -= pairs / len(chains) * 8
                np.add.at(up_moves, (labels[:-1], labels[1:]), 8 / len(chains))
            self.weights += rate * up
            self.moves += rate * up_moves

    @staticmethod
    def _chains(tokens: list[str], labels: list[int]) -> Iterator[list]:
        chain: list = []
        for i, token in enumerate(tokens):
            if any(c in "0123456789" for c in token):
                found = features(token[slice(*split_token(token))], tokens[i - 1] if i else "", tokens[i - 2] if i > 1 else "")
                chain.append((found, labels[i]))
            elif chain:
                yield chain
                chain = []
        if chain:
            yield chain

    def scores(self, found: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.index[n] for n in names if n in self.index]].sum(0) for names in found])

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each token and expected label pairs (forward-backward)."""
        n, size = scores.shape
        total = lambda x, axis: np.log(np.exp(x - x.max()).sum(axis)) + x.max()
        ahead, back = np.zeros((n, size)), np.zeros((n, size))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + total(ahead[i - 1][:, None] + self.moves, 0)
        for i in range(n - 2, -1, -1):
            back[i] = total(self.moves + scores[i + 1] + back[i + 1], 1)
        norm = total(ahead[-1], 0)
        pairs = sum((np.exp(ahead[i][:, None] + self.moves + scores[i + 1] + back[i + 1] - norm) for i in range(n - 1)),
                    np.zeros((size, size)))
        return np.exp(ahead + back - norm), pairs

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Likeliest labels of many chains at once. ``first`` marks where chains
        start (and the end); step ``i`` handles the i-th token of every chain."""
        lengths = np.diff(first)
        came, best = np.zeros(scores.shape, np.int64), scores.copy()
        order = np.argsort(-lengths, kind="stable")
        starts, ordered = first[:-1][order], lengths[order]
        for step in range(1, int(ordered[0]) if len(ordered) else 0):
            at = starts[:np.searchsorted(-ordered, -step, "left")] + step
            paths = best[at - 1][:, :, None] + self.moves
            came[at] = paths.argmax(1)
            best[at] += paths.max(1)
        labels = np.zeros(len(scores), np.int64)
        last = first[1:] - 1
        labels[last] = best[last].argmax(1)
        for step in range(int(ordered[0]) - 1 if len(ordered) else 0, 0, -1):
            at = starts[:np.searchsorted(-ordered, -step, "left")] + step
            labels[at - 1] = came[at, labels[at]]
        return labels


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the exact patterns accept, by kind and start."""
    spans = []
    low, at = 0, text.find("@")
    while at >= 0:
        name = text[low:at]
        start = low + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((0, start, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
            spans.append((3, *m.span()))
    return spans


def find_spans(texts: tx.Texts, model: ChainModel) -> tuple[list[list], list[list]]:
    """Per text, the patterns' spans and all spans, in code points."""
    n = len(texts)
    base: list[list] = [[] for _ in range(n)]
    extra: list[list] = [[] for _ in range(n)]
    digit = (texts.data >= 0x30) & (texts.data <= 0x39)
    found = tx.words(texts, ~tx.SPACE, fold=False)
    sums = np.concatenate([[0], np.cumsum(digit)])
    hits = np.flatnonzero(sums[found.ends] > sums[found.starts])
    point = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    raw, text = texts.data.tobytes(), found.text_of()

    signs = np.flatnonzero(digit | (texts.data == 0x40))
    for i in np.unique(tx.crossing(texts, signs)):
        base[i] = pattern_spans(raw[texts.offsets[i]:texts.offsets[i + 1]].decode("utf-8"))
    if not len(hits):
        return base, base

    word = lambda j: raw[found.starts[j]:found.ends[j]].decode("utf-8")
    rows, spans = [], []
    for j in hits:
        i, token = text[j], word(j)
        start, end = split_token(token)
        inner = j - found.first[i]
        rows.append(features(token[start:end], word(j - 1) if inner > 0 else "", word(j - 2) if inner > 1 else ""))
        at = int(point[found.starts[j]] - point[texts.offsets[i]])
        spans.append((at + start, at + end))
    breaks = np.flatnonzero((np.diff(hits) > 1) | (np.diff(text[hits]) > 0)) + 1
    labels = model.decode(model.scores(rows), np.concatenate([[0], breaks, [len(hits)]]))
    heads = {0, *breaks.tolist()}
    for k in np.flatnonzero(labels):
        i, kind = text[hits[k]], KINDS.index(model.kinds[labels[k] - 1])
        if k not in heads and labels[k - 1] == labels[k] and extra[i] and extra[i][-1][2] == spans[k - 1][1]:
            extra[i][-1] = (kind, extra[i][-1][1], spans[k][1])
        else:
            extra[i].append((kind, *spans[k]))
    return base, [sorted(b + _apart(e, b)) if e else b for b, e in zip(base, extra)]


def _apart(added: list, base: list) -> list:
    """Those of ``added`` that overlap none of ``base``."""
    if not base:
        return added
    starts = np.array(sorted((s, e) for _, s, e in base))
    reach = np.maximum.accumulate(starts[:, 1])
    keep = []
    for span in added:
        at = np.searchsorted(starts[:, 0], span[2]) - 1
        if at < 0 or reach[at] <= span[1]:
            keep.append(span)
    return keep


def listed(spans: list) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


FIELDS = {**{f"n_{k}": "long" for k in KINDS[:4]}, "base_sha256": "string", "spans": "string"}


def find_personal_data(docs: DataFrame, text: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """Add to every row of ``docs`` the number of e-mail addresses, IP addresses,
    card and phone numbers its text has by pattern, a digest of these spans, and
    ``spans``: all spans as kind:start:end, the random field's included.

    Spans the random field adds never overlap a pattern's. A null or empty text
    has none. Columns of ``docs`` named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*FIELDS)
    model = ChainModel(examples)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        *(f"{k} {v}" for k, v in FIELDS.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches, text):
            base, everything = find_spans(texts, model)
            counts = [pa.array([sum(k == kind for k, _, _ in b) for b in base], pa.int64()) for kind in range(4)]
            digests = pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base])
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, *counts, digests, pa.array(map(listed, everything), pa.string())],
                                             names=[*texts.rows.schema.names, *FIELDS])

    return docs.mapInArrow(run, fields)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each of ``spans`` replaced by its kind in brackets; overlapping ones become one."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, text: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """``docs`` with all personal data and secrets in ``text`` replaced by their
    kind, as in "[email]". A null text stays null."""
    ship_package(docs.sparkSession)
    model = ChainModel(examples)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.chunks(batches, text):
            values = texts.rows.column(text).to_pylist()
            for i, spans in enumerate(find_spans(texts, model)[1]):
                if spans:
                    values[i] = redact(values[i], spans)
            columns = texts.rows.columns
            columns[place] = pa.array(values, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=texts.rows.schema.names)

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
