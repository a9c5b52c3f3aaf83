"""Secrets in documents: candidate strings judged by a random forest.

A candidate is whatever has a well-known key format, whatever is assigned to a
name such as ``password``, and any other run of at least 16 characters of the
alphabets that keys use, unless it is an ordinary word.  Most are no secrets:
card numbers, identifiers, paths.  The forest separates them by length, character transitions, how much
of the candidate ordinary words explain, the document's path and the
neighbouring words.  It learns from labelled findings; where none are given,
findings in well-known key formats serve as labels, and the forest carries
over to strings that fit no format.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.llm.letters import CODES, log_probabilities
from traffic_screen.llm.words import buffers, slices

LEAST = 16
#: Labelled findings of either kind that the forest is fitted on, at most.
TRAIN_FINDINGS = 8000
TREES, DEPTH, THRESHOLD = 24, 7, 0.5
MASK = "[secret]"

#: Keys whose format tells what they are, and names that secrets are assigned to.
KNOWN = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30,}|sk_(live|test)_\w+|xox[abprs]-[\w-]+|AIza[\w-]{35}|eyJ[\w-]+")
_NAME = r"(?:pass(?:word|wd|phrase)?|secret|token|api_?key|auth(?!or)\w*|credential)s?[\"']?\s*[=:]+\s*"
ASSIGNED = re.compile(_NAME + r"[\"']?$", re.I)
PLACEHOLDER = re.compile(r"(.)\1{7}|example|placeholder|changeme|your[_-]", re.I)
WORD = re.compile(r"[A-Za-z]?[a-z]+([-_/][A-Za-z]?[a-z]*)*|[A-Z]+|[-_/+]+")
#: An assigned value: between quotes, or up to a blank or the next parameter of an address.
_VALUE = re.compile((_NAME + r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?((?:(?!&\w+=)[^\s"'<>])+))""").encode(), re.I)
_FORMAT = re.compile(rb"(?<![A-Za-z0-9])(?:" + KNOWN.pattern.encode() + rb")(?![A-Za-z0-9])")

_KEY = np.zeros(256, bool)
_KEY[[ord(c) for c in "+/_-"]] = True
_KEY[48:58] = _KEY[65:91] = _KEY[97:123] = True


def _named(data: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Where assigned values and well-known keys start and end, in order."""
    found = []
    for at, end in zip(texts[:-1], texts[1:], strict=True):
        raw, taken = data[at:end].tobytes(), []
        for match in _VALUE.finditer(raw):
            start, stop = match.span(match.lastindex)
            if match.lastindex == 3:  # a sentence may go on behind it
                stop = start + len(raw[start:stop].rstrip(b".,;:)]}"))
            if stop > start:
                taken.append((start, stop))
        values = len(taken)
        for match in _FORMAT.finditer(raw):
            after = bisect_left(taken, match.end(), hi=values, key=lambda span: span[0])
            if not after or taken[after - 1][1] <= match.start():
                taken.append(match.span())
        found += [(int(at) + a, int(at) + b) for a, b in sorted(taken)]
    return found


def candidates(column: pa.Array) -> Iterator[tuple[int, int, str, str, str]]:
    """(text, byte offset, value, what stands before, what follows) of each candidate."""
    data, texts = buffers(column)
    key = np.concatenate([[False], _KEY[data], [False]])
    named = dict(_named(data, texts))
    for start, end in named.items():
        key[start + 1 : end + 1] = False
    edges = np.flatnonzero(key[1:] != key[:-1])
    long = edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= LEAST]
    for start, end in sorted([*map(tuple, long.tolist()), *named.items()]):
        first = np.searchsorted(texts, start, "right") - 1
        while start < end:  # a run never crosses from one text into the next
            stop = min(end, texts[first + 1])
            value = data[start:stop].tobytes().decode()
            if start in named or stop - start >= LEAST and not WORD.fullmatch(value):
                before = data[max(texts[first], start - 32) : start].tobytes().decode("utf-8", "ignore")
                after = data[stop : min(texts[first + 1], stop + 32)].tobytes().decode("utf-8", "ignore")
                yield int(first), int(start - texts[first]), value, before, after
            start, first = stop, first + 1


def describe(value: str, before: str, after: str, path: str | None, letters: np.ndarray) -> list[float]:
    """A candidate's features."""

    def typical(text: str) -> np.ndarray:
        code = np.concatenate([[0], CODES[np.frombuffer(text.encode() or b" ", np.uint8)], [0]])
        return letters[code[:-2], code[1:-1], code[2:]]

    raw = np.frombuffer(value.encode(), np.uint8)
    digit, upper, lower = (raw >= 48) & (raw < 58), (raw >= 65) & (raw < 91), raw >= 97
    kind = digit * 1 + upper * 2 + lower * 3
    likely = typical(value)
    left, right = before.rsplit(maxsplit=1)[-1:] or [""], after.split(maxsplit=1)[:1] or [""]
    path = path or ""
    return [
        len(raw),
        digit.mean(),
        upper.mean(),
        lower.mean(),
        len(np.unique(raw)) / min(len(raw), 64),
        (kind[1:] != kind[:-1]).mean(),
        likely.mean(),
        (likely > -4).mean(),  # the share that ordinary words cover
        max((len(x) for x in re.findall("[a-z]+|[A-Z]+", value)), default=0) / len(raw),
        all(c in "0123456789abcdefABCDEF" for c in value),
        before[-1:] in ("=", ":", '"', "'"),
        "=" in before[-4:] or ":" in before[-4:],
        typical(left[0]).mean(),
        typical(right[0]).mean(),
        before[-1:] in ("/", ".", "?", "&"),
        path.count("/"),
        bool(re.search("test|example|sample|doc", path, re.I)),
    ]


def known_format(value: str, before: str) -> bool:
    """The label that a finding's format gives it.  An ordinary word after a colon and a blank is prose."""
    prose = before[-1:].isspace() and WORD.fullmatch(value)
    return not PLACEHOLDER.search(value) and bool(KNOWN.fullmatch(value) or ASSIGNED.search(before) and not prose)


class Forest:
    """Classification trees over bootstrap samples, each split on the best of a few random features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.trees = [self._grow(rows, labels, rng.integers(0, len(labels), len(labels)), DEPTH, rng) for _ in range(TREES if len(labels) else 0)]

    def _grow(self, rows: np.ndarray, labels: np.ndarray, at: np.ndarray, depth: int, rng: np.random.Generator):
        share = float(labels[at].mean())
        if not depth or share in (0.0, 1.0) or len(at) < 4:
            return share
        best = (0.0, None)
        for f in rng.choice(rows.shape[1], 5, replace=False):
            for cut in np.unique(np.quantile(rows[at, f], np.linspace(0.05, 0.95, 12))):
                left = rows[at, f] <= cut
                n, p = left.sum(), labels[at][left].sum()
                if 0 < n < len(at):
                    # Less impurity means a larger sum of squares.
                    rest, q = len(at) - n, labels[at].sum() - p
                    gain = (p**2 + (n - p) ** 2) / n + (q**2 + (rest - q) ** 2) / rest
                    if gain > best[0]:
                        best = (gain, (f, cut))
        if not best[1]:
            return share
        f, cut = best[1]
        left = rows[at, f] <= cut
        return f, cut, self._grow(rows, labels, at[left], depth - 1, rng), self._grow(rows, labels, at[~left], depth - 1, rng)

    def score(self, row: list[float]) -> float:
        """Share of the trees' votes for a secret; 0 without any training."""
        total = 0.0
        for tree in self.trees:
            while isinstance(tree, tuple):
                tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
            total += tree
        return total / max(len(self.trees), 1)


class SecretScan:
    """A scanner fitted on ``documents`` (doc_id, text, and source as the path) or on labelled ``findings``.

    ``findings`` has value, before, after, path and label (0 or 1).  Null and
    empty texts have no findings.
    """

    def __init__(self, documents: DataFrame, findings: DataFrame | None = None):
        letters = log_probabilities(documents.select("text"))
        if findings is None:
            findings = documents.select("text", F.col("source").cast("string").alias("path")).mapInArrow(_labelled, "value string, before string, after string, path string, label int")
        order = F.xxhash64("value", "before", "after", "path")
        some = [findings.where(F.col("label") == k).orderBy(order).limit(TRAIN_FINDINGS).collect() for k in (0, 1)]
        rows = [r for part in some for r in part]
        described = np.array([describe(r.value, r.before, r.after, r.path, letters) for r in rows], float)
        forest = Forest(described, np.array([r.label for r in rows], float))
        self._sent = documents.sparkSession.sparkContext.broadcast((letters, forest))  # of fixed size

    def findings(self, documents: DataFrame) -> DataFrame:
        """(doc_id, at, length, sha256, score, secret) of every candidate; ``at`` and ``length`` count bytes."""
        sent = self._sent

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1):
                ids, rows = batch.column(0), []
                for text, at, value, score in _scored(batch.column(1), batch.column(2), *sent.value):
                    rows.append((ids[text].as_py(), at, len(value.encode()), hashlib.sha256(value.encode()).hexdigest(), score, score >= THRESHOLD))
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], ["doc_id", "at", "length", "sha256", "score", "secret"])

        rows = documents.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"))
        return rows.mapInArrow(scan, "doc_id long, at long, length long, sha256 string, score double, secret boolean")

    def redacted(self, documents: DataFrame) -> DataFrame:
        """The same documents with every secret replaced by a mask."""
        sent, place = self._sent, {c: i for i, c in enumerate(documents.columns)}

        def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, place["text"]):
                texts = batch.column(place["text"])
                found: dict[int, list[tuple[int, int]]] = {}
                for text, at, value, score in _scored(texts, batch.column(place["source"]), *sent.value):
                    if score >= THRESHOLD:
                        found.setdefault(text, []).append((at, at + len(value.encode())))
                if found:
                    changed = texts.to_pylist()
                    for text, spans in found.items():
                        raw, at, pieces = changed[text].encode(), 0, []
                        for start, end in spans:
                            pieces += [raw[at:start], MASK.encode()]
                            at = end
                        changed[text] = b"".join([*pieces, raw[at:]]).decode()
                    batch = batch.set_column(place["text"], batch.schema.field(place["text"]), pa.array(changed, texts.type))
                yield batch

        return documents.mapInArrow(mask, documents.schema)


_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_()]


def _scored(texts: pa.Array, paths: pa.Array, letters: np.ndarray, forest: Forest) -> Iterator[tuple[int, int, str, float]]:
    for text, at, value, before, after in candidates(texts):
        yield text, at, value, forest.score(describe(value, before, after, paths[text].as_py(), letters))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0):
        rows = [(v, b, a, batch.column(1)[i].as_py(), int(known_format(v, b))) for i, _, v, b, a in candidates(batch.column(0))]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.string()] * 4 + [pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["value", "before", "after", "path", "label"])
