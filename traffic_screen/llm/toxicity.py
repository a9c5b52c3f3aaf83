"""Toxicity of documents, read through the disguises that toxic words wear.

Words written with digits and symbols, letter by letter or with drawn-out
letters are seen as the output of a noisy channel.  Every character opens a
lattice of letters that it may stand for; the Viterbi path under a letter
model of the corpus restores the word.

What is toxic is learned from labelled documents: beginnings of words that
occur in toxic documents more often than chance explains, given how many
beginnings were tried.  A document scores as its strongest such word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.llm.language import held_out
from traffic_screen.llm.letters import CODES, log_probabilities
from traffic_screen.llm.words import U64, buffers, slices, word_hashes
from traffic_screen.session import run_folder, saved

#: Bytes of the word beginnings that serve as features, besides whole words.
BEGINNINGS = (4, 5, 6, 8)
TOXIC = 0.7

#: Letters that digits and symbols stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
#: Log weight of a look-alike that stands for itself; these often follow a word.
KEPT = {"!": 0.0, "|": 0.0, "+": 0.0}
_ODD = "".join(LOOKALIKES)
DISGUISED = re.compile(
    rf"(?<![A-Za-z{_ODD}])(?=[{_ODD}]*[A-Za-z])[A-Za-z]*[{_ODD}][A-Za-z{_ODD}]*"  # l0ser, stup1d, cra9
    rf"|(?<![^\W_])[A-Za-z{_ODD}](?:[ .\-_*][A-Za-z{_ODD}]){{2,}}(?![^\W_])"  # i d i o t, 1 d 1 0 t
    r"|(?<![A-Za-z])[A-Za-z]*([A-Za-z])\1\1[A-Za-z]*"  # stuuupid
)
_LETTER = re.compile("[A-Za-z]")
_LOOKALIKE = np.zeros(256, bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES]] = True


class Restorer:
    """Restores disguised words under a letter model (log P of a letter after two others)."""

    def __init__(self, letters: np.ndarray):
        self._letters = letters
        self.word = lru_cache(1 << 16)(self._decode)

    def _decode(self, word: str) -> str:
        if not _LETTER.search(word):  # spaced digits
            return word
        # The best restoration for each pair of last letters: score, end and, for long words, what stands before the end.
        paths: dict = {(0, 0): (0.0, "", None)}
        for i, char in enumerate(word.lower()):
            if char in LOOKALIKES:
                steps = [*((c, -1.0) for c in LOOKALIKES[char]), (char, KEPT.get(char, -4.0))]
            elif char.isalpha():
                drawn = i > 1 and word[i - 1].lower() == char
                steps = [(char, -1.5), ("", 0.0)] if drawn else [(char, 0.0)]
            else:
                steps = [("", -0.5), (" ", -4.0)]
            after: dict = {}
            for (a, b), (score, text, before) in paths.items():
                if len(text) > 64:
                    text, before = "", (before, text)
                for letter, cost in steps:
                    c = int(CODES[ord(letter)]) if letter else -1
                    at = (a, b) if c < 0 else (b, c)
                    total = score + cost + (0.0 if c < 0 or b == c == 0 else float(self._letters[a, b, c]))
                    if at not in after or total > after[at][0]:
                        after[at] = (total, text + letter, before)
            paths = after
        ends = [(score + (float(self._letters[a, b, 0]) if b else 0.0), text, before) for (a, b), (score, text, before) in paths.items()]
        _, text, before = max(ends, key=lambda end: end[:2])
        pieces = [text]
        while before:
            before, text = before
            pieces.append(text)
        return "".join(reversed(pieces))

    def texts(self, column: pa.Array) -> pa.Array:
        """The texts with disguised words restored."""
        data, texts = buffers(column)
        n = len(data)
        if n < 3:
            return column
        letter = (CODES[data] > 0) & (data < 128)
        low = data | 32
        odd = np.zeros(n, bool)  # places where one of the disguises may start
        look = _LOOKALIKE[data]
        odd[:-1] |= (look[:-1] & letter[1:]) | (letter[:-1] & look[1:])
        odd[:-2] |= letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:])
        either = letter | look
        alone = either & ~np.append(either[1:], False) & ~np.append(False, either[:-1])
        odd[:-2] |= alone[:-2] & alone[2:]
        hits = np.concatenate([[0], np.cumsum(odd)])[texts]
        some = np.flatnonzero(np.diff(hits))
        if not len(some):
            return column
        out = column.to_pylist()
        for i in some:
            out[i] = DISGUISED.sub(lambda m: self.word(m[0]), out[i])
        return pa.array(out, column.type)


def beginnings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each word's beginnings and the word itself; words are runs of letters."""
    data, texts = buffers(column)
    letter = np.concatenate([[False], CODES[data] > 0, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1]).reshape(-1, 2)
    # A run that goes on in the next text is cut at the border.
    starts, ends = edges[:, 0], edges[:, 1]
    inner = texts[1:-1][letter[1:][np.minimum(texts[1:-1], len(data))] & letter[texts[1:-1]]]
    starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    keep = ends > starts
    starts, ends = starts[keep], ends[keep]
    text = np.searchsorted(texts, starts, "right") - 1
    owners, found = [], []
    for size in (*BEGINNINGS, 0):
        on = ends - starts > size if size else np.ones(len(starts), bool)
        stop = starts[on] + size if size else ends
        # Beginnings equal to a whole word count as the same feature.
        found.append(word_hashes(data, starts[on], stop))
        owners.append(text[on])
    return np.concatenate(owners), np.concatenate(found)


def _counted(letters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in slices(batches, 0):
            toxic = batch.column(1).to_numpy() == 1
            text, feature = beginnings(restorer.texts(batch.column(0)))
            order = np.lexsort((text, feature))
            text, feature = text[order], feature[order]
            once = np.ones(len(text), bool)
            once[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
            text, feature = text[once], feature[once]
            values, which = np.unique(feature, return_inverse=True)
            bad, every = np.bincount(which, toxic[text], len(values)), np.bincount(which, minlength=len(values))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array(every.astype(np.int64))], ["feature", "toxic", "texts"])

    return run


_COUNTED = "feature long, toxic long, texts long"


def _voted(letters: np.ndarray, features: np.ndarray, evidence: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in slices(batches, 0):
            toxic = batch.column(1).to_numpy() == 1
            text, feature = beginnings(restorer.texts(batch.column(0)))
            at = np.searchsorted(features, feature)
            hit = features[np.minimum(at, len(features) - 1)] == feature if len(features) else np.zeros(len(at), bool)
            text, at = text[hit], at[hit]
            order = np.lexsort((-at, evidence[at], text))
            best = order[np.append(text[order][1:] != text[order][:-1], True)] if len(order) else order
            bad, every = (np.bincount(at[best], w, len(features)).astype(np.int64) for w in (toxic[text[best]], None))
            some = np.flatnonzero(every)
            yield pa.RecordBatch.from_arrays([pa.array(features[some].view(np.int64)), pa.array(bad[some]), pa.array(every[some])], ["feature", "toxic", "texts"])

    return run


def _telling(counts: DataFrame, share: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features that are mostly toxic with more than the least evidence, in order: hash, evidence and chance of toxicity.

    These are what is specific to toxic documents, a small part of the vocabulary.
    """
    part = F.col("toxic") / F.col("texts")
    clean = F.when(part < 1, (F.col("texts") - F.col("toxic")) * F.log((1 - part) / (1 - share))).otherwise(0)
    found = counts.where(part > 0.5).withColumn("evidence", F.col("toxic") * F.log(part / share) + clean).where(F.col("evidence") > least)
    rows = found.select("feature", "evidence", ((F.col("toxic") + share) / (F.col("texts") + 1)).alias("chance")).toPandas()
    features = rows["feature"].to_numpy(np.int64).view(U64)
    order = np.argsort(features)
    return features[order], rows["evidence"].to_numpy(float)[order], rows["chance"].to_numpy(float)[order]


def labelled_texts(documents: DataFrame, known: DataFrame) -> DataFrame:
    """text and toxic of the documents to learn from.

    Labels grow with the documents, so both are dealt out by document at every size; no executor gets all labels.
    """
    rows = documents.where(~held_out(F.col("doc_id"))).join(known.hint("shuffle_hash"), "doc_id")
    return rows.select("text", F.col("toxic").cast("int"))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``documents`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1); held-out documents' labels are
    never used.  Texts without telling words, empty and null ones included,
    score half the share of toxic documents.  Without labels that is 0.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "toxicity")
    letters = log_probabilities(documents.select("text"))
    known = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (totals["toxic"] or 0) / max(totals["n"], 1)
    features, chances = np.zeros(0, U64), np.zeros(0)
    if 0 < share < 1:
        rows = saved(labelled_texts(documents, known), f"{folder}/rows")
        rows.mapInArrow(_counted(letters), _COUNTED).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where("texts > 1").write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")
        # The odds that a harmless beginning looks this toxic are below exp(-evidence), and this many were tried.
        first = _telling(counts, share, float(np.log(max(counts.count(), 2))) / 2)
        # Whatever else toxic documents and their copies have in common also looks toxic.  So each document now counts
        # for its strongest beginning only, and what is nobody's strongest is dropped.
        votes = rows.mapInArrow(_voted(letters, *first[:2]), _COUNTED).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        features, _, chances = _telling(votes, share, 4.0)
    sent = spark.sparkContext.broadcast((letters, features, chances, share / 2))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, features, chances, low = sent.value
        restorer = Restorer(letters)
        for batch in slices(batches, 2):
            scores = np.full(batch.num_rows, low)
            if len(features):
                text, feature = beginnings(restorer.texts(batch.column(2)))
                at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
                hit = features[at] == feature
                np.maximum.at(scores, text[hit], chances[at[hit]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= TOXIC).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
