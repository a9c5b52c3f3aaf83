"""Benchmark questions in training documents, also when their parameters were changed.

Texts become templates: numbers, names and units turn into typed placeholders,
punctuation at word edges and case go.  Windows of a benchmark item's template
are joined by hash with those of all documents.  Where they meet, each slot
value of the item must stand for one value throughout the copy; a chance match
of frames breaks that.  A document is contaminated by an item when such
windows cover enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.llm.words import U64, buffers, mix, slices, windows, word_hashes, words

#: Words of a window; shorter items are one window.  Least share of an item's windows that must occur.
WINDOW, SHARE = 8, 0.5
#: Bits of the filter that spares most document windows the join.  It never rejects a match, however many items there are.
_BITS = 1 << 23

UNITS = "% km m cm mm mi ft in kg g mg lb oz l ml s ms min h hours hour minutes minute seconds days day years year percent dollars dollar euros euro usd eur kmh mph degrees".split()

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_PLAIN = _DIGIT | _UPPER
_PLAIN[97:123] = True
_PLAIN[128:] = True
_PLAIN[ord("%")] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:\"'"]] = True
_KINDS = mix(np.arange(11, 14, dtype=U64))


def _hashes(tokens: list[str]) -> np.ndarray:
    data, texts = buffers(pa.array(tokens))
    return word_hashes(data, texts[:-1], texts[1:])


_UNITS = np.sort(_hashes(UNITS))


def template(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the templates as hashes, the words themselves as hashes, which are placeholders, and each text's first word."""
    starts, ends, _ = words(data, texts)
    plain = _PLAIN[data]
    at = np.arange(len(data))
    if len(starts):  # cut punctuation off both edges; what has nothing else is no word
        after = np.minimum.accumulate(np.where(plain, at, len(data))[::-1])[::-1]
        before = np.maximum.accumulate(np.where(plain, at, -1))
        last = data[ends - 1]
        a, b = after[starts], before[ends - 1] + 1
        real = a < b
        starts, ends, last = a[real], b[real], last[real]
    own = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, texts)
    if not len(starts):
        return own, own, np.zeros(0, bool), first
    count = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    digits, letters = count(_DIGIT[data]), count(_PLAIN[data] & ~_DIGIT[data])
    number = (digits[ends] > digits[starts]) & (letters[ends] == letters[starts])
    opens = np.ones(len(starts), bool)  # first in a text or after the end of a sentence or line
    opens[1:] = _STOP[last[:-1]]
    lines = count(data == 10)
    opens[1:] |= lines[starts[1:]] > lines[ends[:-1]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    name = _UPPER[data[starts]] & ~opens & ~number
    unit = np.isin(own, _UNITS)
    unit[1:] &= number[:-1]
    unit[0] = False
    kind = np.select([number, name, unit], _KINDS, default=own)
    return kind, own, number | name | unit, first


def _windows(lengths: tuple[int, ...], wanted: np.ndarray | None):
    """A function from (id, text) to windows; with ``wanted``, only those whose bit it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            kind, own, slot, first = template(*buffers(batch.column(1)))
            counts = np.diff(first)
            text = np.repeat(np.arange(batch.num_rows), counts)
            nth = np.arange(len(kind)) - first[:-1][text]
            ids, at, widths, sizes, hashes, slots = [], [], [], [], [], []
            for n in lengths:
                if len(kind) < n:
                    continue
                value = windows(kind, n)
                ok = nth[: len(value)] + n <= counts[text[: len(value)]]
                if wanted is None:  # an item shorter than a window is one window of its own length
                    ok &= (n == WINDOW) | (counts[text[: len(value)]] == n)
                else:
                    bit = (value % U64(_BITS)).astype(np.int64)
                    ok &= (wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                for i in np.flatnonzero(ok):
                    slots.append(own[i : i + n][slot[i : i + n]].view(np.int64))
                where = np.flatnonzero(ok)
                ids.append(text[where])
                at.append(nth[where])
                widths.append(np.full(len(where), n))
                sizes.append(counts[text[where]] - n + 1)
                hashes.append(value[where].view(np.int64))
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(join(ids))), *(pa.array(join(x), pa.int64()) for x in (at, widths, sizes, hashes)), pa.array(slots, pa.list_(pa.int64()))],
                ["id", "at", "width", "windows", "hash", "slots"],
            )

    return run


_ROW = "id long, at long, width long, windows long, hash long, slots array<long>"


def contaminated(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, matched, windows, share) for each document that holds enough of a benchmark item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Null and
    empty texts match nothing; rows that repeat an id count as one text.  An
    empty benchmark gives no rows.
    """
    spark = documents.sparkSession
    every = tuple(range(1, WINDOW + 1))
    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_windows(every, None), _ROW)
    bits = items.select(F.col("hash").bitwiseAND(_BITS - 1).alias("bit"))
    found = np.array(bits.distinct().toPandas()["bit"], np.int64)  # at most one number for each bit
    mask = np.zeros(_BITS, bool)
    mask[found] = True
    sent = spark.sparkContext.broadcast(np.packbits(mask, bitorder="little"))  # a megabyte
    lengths = tuple(sorted(r[0] for r in items.select("width").distinct().collect()))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _windows(lengths, sent.value)(batches)

    hits = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(candidates, _ROW).select(F.col("id").alias("doc_id"), "hash", F.col("at").alias("doc_at"), F.col("slots").alias("theirs"))
    both = hits.join(items.select(F.col("id").alias("item_id"), "hash", "at", "windows", "slots"), "hash").where("size(slots) = size(theirs)")
    # Windows of one copy share their shift; there are no more of them than the item has windows.
    copies = (
        both.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(F.max("windows").alias("windows"), F.collect_set("at").alias("ats"), F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "theirs")))).alias("pairs"))
        .where("size(pairs) = size(array_distinct(pairs.slots))")
    )
    return (
        copies.select("doc_id", "item_id", "windows", F.explode("ats").alias("at"))
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("at").alias("matched"), F.max("windows").alias("windows"))
        .withColumn("share", F.col("matched") / F.col("windows"))
        .where(F.col("share") >= share)
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(contaminated(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
