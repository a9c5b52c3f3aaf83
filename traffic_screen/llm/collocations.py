"""Collocations by set-oriented mining: phrases whose parts occur together more often than apart.

The corpus is cut into blocks of one language.  A block's occurrence relation
lists, in order, where each frequent phrase of k words starts.  Two phrases that
start at neighbouring places of one piece of text overlap in all but one word,
so a merge-join of the relation with itself by place gives all phrases of k + 1
words whose parts are frequent.  The blocks' counts are added up by phrase, and a
semi-join keeps the occurrences of frequent phrases for the next length.

Relations stay in blocks, and no list of phrases is collected or broadcast.  A
block sends one number per distinct phrase, dealt by 64-bit hash, and gets back
which of its phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.llm.words import U64, buffers, mix, word_hashes
from traffic_screen.session import run_folder

#: Least occurrences of a phrase, its greatest number of words, and phrases reported per language.
FREQUENT, LONGEST, REPORTED = 30, 4, 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences, in hundredths.
CONTAINED = 80
#: Text of a block in bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 24

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\v\f\r"]] = True
_GAPS = _ENDS.copy()
_GAPS[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A block's relation: where phrases start (ascending steps), which phrase starts there (an index), and the phrases' hashes
# and texts.  Numbers are packed; each text ends in a line end, which no phrase holds.
_RELATION = "block long, lang string, n_words long, steps binary, phrase binary, hashes binary, texts string"
_COLUMNS = ("block", "lang", "n_words", "steps", "phrase", "hashes", "texts")
_REMAINING = pa.schema(
    [("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("steps", pa.binary()), ("phrase", pa.binary()), ("hashes", pa.binary())]
    + [("texts", pa.string()), ("named", pa.list_(pa.struct([("phrase", pa.string()), ("f", pa.int64())])))]
)
#: Distinct phrases are added up in slices of the hashes' range, as many as there are millions of words.
SLICE_WORDS = 1_000_000


@dataclass
class Occurrences:
    """Places in ascending order, the phrase that starts at each, and every phrase's hash."""

    at: np.ndarray
    phrase: np.ndarray
    hashes: np.ndarray

    def packed(self) -> dict[str, bytes]:
        steps = np.diff(self.at, prepend=0).astype(np.int32)
        return {"steps": _pack(steps), "phrase": _pack(self.phrase.astype(np.int32)), "hashes": self.hashes.tobytes()}

    @staticmethod
    def unpacked(row: dict) -> Occurrences:
        return Occurrences(np.cumsum(_unpack(row["steps"], np.int32)), _unpack(row["phrase"], np.int32), np.frombuffer(row["hashes"], U64))

    def extended(self) -> tuple[Occurrences, np.ndarray, np.ndarray]:
        """The merge-join with itself on neighbouring places; also which two phrases each longer phrase is made of."""
        first = np.flatnonzero(np.diff(self.at) == 1)
        pairs, phrase = np.unique(self.phrase[first].astype(np.int64) * len(self.hashes) + self.phrase[first + 1], return_inverse=True)
        left, right = np.divmod(pairs, max(len(self.hashes), 1))
        return Occurrences(self.at[first], phrase, mix(self.hashes[left] * U64(0xD6E8FEB86659FD93) + self.hashes[right])), left, right

    def counts(self) -> np.ndarray:
        return np.bincount(self.phrase, minlength=len(self.hashes))

    def only(self, frequent: np.ndarray) -> Occurrences:
        """The semi-join with a set of phrases, given as a mask."""
        stays = frequent[self.phrase]
        return Occurrences(self.at[stays], (np.cumsum(frequent) - 1)[self.phrase[stays]], self.hashes[frequent])


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes, the lowest of every number first, then the next: small numbers leave long runs of zeros."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def collocations(documents: DataFrame, frequent: int = FREQUENT, longest: int = LONGEST, reported: int = REPORTED, block_bytes: int = BLOCK_BYTES, slice_words: int = SLICE_WORDS) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased in A-Z, cut into pieces at ``. , ; : ! ?`` and line ends,
    and into words at spaces and tabs.  ``a`` counts a phrase of two to ``longest``
    words, ``l`` and ``r`` the parts of its worst cut, ``n`` all words of the
    language, and score is 2000000 a / (l + r), rounded down.  Phrases that nearly
    always stand inside one longer phrase are left out.  Null texts are empty,
    null languages ``und``; every row counts, repeated ones too; other columns are
    ignored.  No frequent phrases give no rows.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_occurrences(block_bytes), _RELATION).write.parquet(f"{folder}/relation-0")
    relation = spark.read.parquet(f"{folder}/relation-0")
    relation.groupBy("lang").agg(F.sum("n_words").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    slices = (totals.agg(F.sum("n")).first()[0] or 0) // slice_words + 1
    for size in range(1, longest + 1):
        counts = relation.select("block", "steps", "phrase", "hashes").mapInArrow(_counts(size > 1, slices), "slice long, block long, steps binary, n binary")
        kept = counts.groupBy("slice").applyInArrow(_frequent(frequent), "block long, kept binary, totals binary")
        kept = kept.groupBy("block").agg(F.collect_list(F.struct("kept", "totals")).alias("kept"))
        remaining = relation.join(kept, "block").select(*_COLUMNS, "kept").mapInArrow(_semi_joined(size > 1), f"{_RELATION}, named array<struct<phrase: string, f: long>>")
        if size == longest:
            remaining = remaining.select("lang", "named")
        # Each relation takes the place of the one before the last, which nothing reads any more.
        remaining.write.mode("overwrite").parquet(f"{folder}/relation-{size % 2}")
        relation = spark.read.parquet(f"{folder}/relation-{size % 2}")
        relation.select("lang", F.inline("named")).withColumn("words", F.lit(size)).write.mode("append").parquet(f"{folder}/frequent")
    return _ranked(spark.read.parquet(f"{folder}/frequent"), reported).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _occurrences(block_bytes: int):
    """Blocks of texts as relations of all their words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(1).filter(pa.array(np.asarray(langs.indices) == code))
                seed = word_hashes(np.frombuffer(f"{lang} ".encode(), np.uint8), np.array([0]), np.array([len(lang.encode()) + 1]))
                _, bounds = buffers(texts)
                at = 0
                while at < len(texts):
                    to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
                    places, words = _words(texts.slice(at, to - at))
                    data, starts = buffers(words.dictionary)
                    hashes = mix(word_hashes(data, starts[:-1], starts[1:]) ^ seed)
                    found = Occurrences(places, np.asarray(words.indices), hashes).packed()
                    texts_of_words = "".join(f"{w}\n" for w in words.dictionary.to_pylist())
                    yield pa.RecordBatch.from_pylist([{"block": number, "lang": lang, "n_words": len(places), **found, "texts": texts_of_words}])
                    number, at = number + 1, to

    return read


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The place and the text of each word; a place is left free between pieces, so neighbours are in one piece."""
    data, bounds = buffers(texts)
    data = _LOWER[data]
    inside = ~_GAPS[data]
    borders = np.zeros(len(data) + 1, bool)
    borders[bounds] = True
    first = np.flatnonzero(inside & (borders[:-1] | np.concatenate([[True], ~inside[:-1]])))
    last = np.flatnonzero(inside & (borders[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    pieces = np.cumsum(_ENDS[data] | borders[:-1])[first]
    places = np.arange(len(first)) + np.cumsum(np.diff(pieces, prepend=pieces[:1]) > 0)
    offsets = np.concatenate([[0], np.cumsum(last - first)])
    words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return places, words.dictionary_encode()


def _counts(extend: bool, slices: int):
    """How often each phrase starts in each block: hashes in ascending steps and their counts, a row for each slice of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = Occurrences.unpacked(row)
            if extend:
                found, _, _ = found.extended()
            order = np.argsort(found.hashes)
            hashes, n = found.hashes[order], found.counts()[order]
            ends = [*np.searchsorted(hashes, np.arange(slices, dtype=U64) * U64((2**64 - 1) // slices)), len(hashes)]
            rows = [
                {"slice": i, "block": row["block"], "steps": _pack(np.diff(hashes[a:b], prepend=U64(0))), "n": _pack(n[a:b].astype(np.int32))}
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))
                if a < b
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return count


def _frequent(least: int):
    """Adds up a slice's counts: each block learns its frequent phrases, and the first block that has one also its total."""

    def total(slice: pa.Table) -> pa.Table:
        blocks = slice.column("block").to_pylist()
        parts = [np.cumsum(_unpack(p, U64), dtype=U64) for p in slice.column("steps").to_pylist()]
        n = np.concatenate([_unpack(p, np.int32) for p in slice.column("n").to_pylist()])
        hashes, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        sums = np.add.reduceat(n[order], first, dtype=np.int64)
        totals = np.zeros(len(hashes), np.int64)
        totals[order[first]] = sums
        stays = np.empty(len(hashes), bool)
        stays[order] = np.repeat(sums >= least, np.diff(first, append=len(hashes)))
        ends = np.searchsorted(owner[stays], np.arange(len(parts) + 1))
        hashes, totals = hashes[stays], totals[stays]
        rows = [(blocks[i], hashes[a:b].tobytes(), totals[a:b].tobytes()) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
        schema = pa.schema([("block", pa.int64()), ("kept", pa.binary()), ("totals", pa.binary())])
        return pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return total


def _semi_joined(extend: bool):
    """Relations without the phrases that are rare everywhere, and the totals of those that this block is the first to have."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found, texts = Occurrences.unpacked(row), row["texts"].split("\n")
            left = right = np.arange(len(found.hashes))
            if extend:
                found, left, right = found.extended()
            kept = row.pop("kept")
            hashes, totals = (np.frombuffer(b"".join(k[name] for k in kept), kind) for name, kind in (("kept", U64), ("totals", np.int64)))
            order = np.argsort(hashes)
            at = order[np.minimum(np.searchsorted(hashes[order], found.hashes), len(hashes) - 1)]
            frequent = hashes[at] == found.hashes
            # A longer phrase is its left part and the last word of its right part.
            parts = zip(left[frequent], right[frequent], strict=True)
            joined = [f"{texts[a]} {texts[b].rpartition(' ')[2]}" if extend else texts[a] for a, b in parts]
            named = [{"phrase": phrase, "f": f} for phrase, f in zip(joined, totals[at[frequent]].tolist(), strict=True) if f]
            batch = {**row, **found.only(frequent).packed(), "texts": "".join(f"{t}\n" for t in joined), "named": named}
            yield pa.RecordBatch.from_pylist([batch], _REMAINING)

    return keep


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ranked(frequent: DataFrame, reported: int) -> DataFrame:
    """Scores the phrases by their worst cut and ranks those that no longer phrase explains."""
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    left, right = (frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) as decimal(38, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: part(i, k))))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "worst.score")
