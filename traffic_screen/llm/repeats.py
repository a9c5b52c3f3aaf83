"""Removing passages that repeat across or within documents, by merging Burrows-Wheeler transforms.

A passage counts as repeated where a string of 100 bytes also starts earlier.

1. Every 100-byte string belongs to the least hash among its 16-byte pieces,
   its anchor.  Neighbouring strings mostly share their anchor and form one
   segment; equal strings always share it.
2. Equal segments are reduced to the first of them; the others are repeats.
3. Anchors that still have different segments bring their first texts
   together.  Each shard of texts gets its own transform.  An interleave of
   all shards is refined symbol by symbol, as a transform of the union would
   order them, without sorting the suffixes anew.  Symbols are blocks of 50
   bytes, so two rounds order all suffixes by 100 bytes.  The boundaries that
   a round adds are the common prefixes of that length; suffixes without a
   boundary between them after the last round are a repeated interval.

4. An anchor in a very common line can have more text than one task should
   merge.  Such text is reduced in parts of bounded size, wherever it lies, and
   only the strings that are first in their part are compared by hash.

Texts are whole and matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.llm.words import _BASE, _DOWN, _UP, BLOCK, U64, buffers, mix, slices
from traffic_screen.session import run_folder, saved

LENGTH, PIECE, SYMBOL = 100, 16, 50
#: Bytes merged at a time, and bytes of a shard.
_MERGED, _SHARD = 1 << 20, 1 << 17
_BYTES = mix(np.arange(301, 557, dtype=U64) * U64(_BASE))


def sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any string of ``data`` follows."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=out[1:])
    return out


def strings(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every string of ``width`` bytes, whatever the length of ``data``."""
    out = np.empty(max(len(data) - width + 1, 0), U64)
    for at in range(0, len(out), BLOCK - width):
        total = sums(data[at : at + BLOCK - 1])
        n = len(total) - width
        out[at : at + n] = mix((total[width:] - total[:-width]) * _DOWN[:n])
    return out


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, U64(0xFFFFFFFFFFFFFFFF))
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def segments(data: np.ndarray, fine: bool = False) -> tuple[np.ndarray, ...]:
    """(start, strings, anchor, digest, loops) of each segment of one text's bytes: it covers ``strings`` + 99 bytes.

    ``loops`` is 1 where the anchor occurs twice, as only then can the segment
    repeat a string by itself.

    With ``fine``, strings of a segment also share their greatest hash, which
    splits anchors that lie in a very common line by what stands around it.
    """
    parts = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK - LENGTH):
        piece = data[at : at + BLOCK - 1]
        n = len(piece)
        if n < LENGTH:
            break
        total = sums(piece)
        hashes = mix((total[PIECE:] - total[:-PIECE]) * _DOWN[: n - PIECE + 1])
        anchor = lowest = least(hashes, LENGTH - PIECE + 1)
        if fine:
            anchor = mix(anchor ^ mix(least(~hashes, LENGTH - PIECE + 1)))
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(start[1:], len(anchor))
        digest = mix((total[end + LENGTH - 1] - total[start]) * _DOWN[start] + (end - start).astype(U64))
        within = np.lib.stride_tricks.sliding_window_view(hashes, LENGTH - PIECE + 1)
        low = lowest[start, None]
        first = start + (within[start] == low).argmax(axis=1)
        last = end - 1 + LENGTH - PIECE - (within[end - 1, ::-1] == low).argmax(axis=1)
        parts.append((start + at, end - start, anchor[start], digest, (last > first).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else tuple(np.zeros(0, t) for t in (np.int64, np.int64, U64, U64, np.int64))


_SEGMENT = "doc long, text_hash long, start long, strings long, anchor long, digest long, loops long"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2):
        data, texts = buffers(batch.column(2))
        found = [segments(data[a:b]) for a, b in zip(texts[:-1], texts[1:], strict=True)]
        row = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
        columns = [np.concatenate([x[k] for x in found]).view(np.int64) for k in range(5)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, columns)], ["doc", "text_hash", "start", "strings", "anchor", "digest", "loops"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of segments (doc, text_hash, text, spans), split by both of their extreme hashes."""
    names = ["key", "doc", "text_hash", "start", "bytes", "loops"]
    for batch in slices(batches, 2):
        data, texts = buffers(batch.column(2))
        keys, rows, starts, pieces, loops = [], [], [], [], []
        for i, spans in enumerate(batch.column(3).to_pylist()):
            own = data[texts[i] : texts[i + 1]]
            start, strings, key, _, loop = segments(own, fine=True)
            # Fine segments lie within the coarse ones that were asked for.
            begin = np.sort(np.array([s["start"] for s in spans]))
            end = np.sort(np.array([s["start"] + s["strings"] for s in spans]))
            asked = np.searchsorted(begin, start, "right") > np.searchsorted(end, start, "right")
            start, strings = start[asked], strings[asked]
            keys.append(key[asked])
            rows.append(np.full(len(start), i))
            loops.append(loop[asked])
            starts.append(start)
            pieces += [own[x:y].tobytes() for x, y in zip(start, start + strings + LENGTH - 1, strict=True)]
        rows, starts, loops = (np.concatenate(x).astype(np.int64) for x in (rows, starts, loops))
        row = pa.array(rows, pa.int64())
        key = pa.array(np.concatenate(keys).astype(U64).view(np.int64))
        yield pa.RecordBatch.from_arrays([key, batch.column(0).take(row), batch.column(1).take(row), pa.array(starts, pa.int64()), pa.array(pieces, pa.binary()), pa.array(loops, pa.int64())], names)


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard, ordered by 100 bytes: symbol before each suffix, its text and its offset.

    A suffix steps through its text in blocks of 50 bytes.  Where no full
    block is left it is empty, and the symbol before a text's start is 0.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    block = np.zeros(len(data) + SYMBOL, U64)
    block[: len(data) - SYMBOL + 1] = strings(data, SYMBOL) | U64(1)
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    place = (ends - sizes)[text] + offset
    order = np.arange(len(text))
    for k in range(LENGTH // SYMBOL - 1, -1, -1):
        symbol = np.where(offset[order] + (k + 1) * SYMBOL <= sizes[text[order]], block[np.minimum(place[order] + k * SYMBOL, len(block) - 1)], U64(0))
        order = order[np.argsort(symbol, kind="stable")]
    before = np.where(offset >= SYMBOL, block[place - SYMBOL], U64(0))
    return before[order], text[order], offset[order]


def merge(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms: which shard each suffix of the union is from, and the number of its repeated interval."""
    source = np.repeat(np.arange(len(shards)), [len(s) for s in shards])
    group = np.zeros(len(source), np.int64)
    symbol = np.empty(len(source), U64)
    for _ in range(LENGTH // SYMBOL):
        for k, before in enumerate(shards):
            symbol[source == k] = before
        step = np.argsort(symbol, kind="stable")  # where each suffix goes with the symbol before it put in front
        symbol, group, source = symbol[step], group[step], source[step]
        new = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.concatenate([[0], np.cumsum(new)])
    return source, group


def runs(doc: np.ndarray, text_hash: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Spans (doc, text_hash, start, end) of the 100-byte strings at these places, which are in order."""
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text_hash[1:] != text_hash[:-1]) | (at[1:] > at[:-1] + LENGTH)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return [pa.array(x.astype(np.int64)) for x in (doc[first], text_hash[first], at[first], at[last] + LENGTH)]


def repeated(pieces: pa.Table) -> pa.RecordBatch:
    """Spans (doc, text_hash, start, end) of the 100-byte strings of ``pieces`` that also start earlier in another piece."""
    texts = pieces["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    shard = np.cumsum(sizes) // _SHARD
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(texts)]
    parts = [transform(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    source, group = merge([p[0] for p in parts])
    text, offset = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
    for k, (_, own, at) in enumerate(parts):
        text[source == k], offset[source == k] = own + cuts[k], at
    full = offset + LENGTH <= sizes[text]
    text, offset, group = text[full], offset[full], group[full]
    doc, text_hash, start = (pieces[c].to_numpy() for c in ("doc", "text_hash", "start"))
    at = start[text] + offset
    order = np.lexsort((at, text_hash[text], doc[text], group))
    new = np.append(True, group[order][1:] != group[order][:-1]) if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # of the own interval
    # Rows that repeat a document bring the same place twice.
    other = (at[order] != at[first]) | (doc[text[order]] != doc[text[first]]) | (text_hash[text[order]] != text_hash[text[first]])
    later = order[other]
    later = later[np.lexsort((at[later], text_hash[text[later]], doc[text[later]]))]
    return pa.RecordBatch.from_arrays(runs(doc[text[later]], text_hash[text[later]], at[later]), ["doc", "text_hash", "start", "end"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that arrive key by key; whole keys are merged together up to a megabyte."""
    held, size = [], 0
    for batch in batches:
        keys = batch.column(0).to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        _, bounds = buffers(batch.column(4))
        at = 0
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            fresh = a > 0 or not held or held[-1].column(0)[-1].as_py() != keys[0]
            if fresh and size + bounds[a] - bounds[at] >= _MERGED:
                if a > at:
                    held.append(batch.slice(at, a - at))
                yield repeated(pa.Table.from_batches(held))
                held, size, at = [], 0, a
        if len(keys) > at:
            held.append(batch.slice(at))
            size += bounds[-1] - bounds[at]
    if held:
        yield repeated(pa.Table.from_batches(held))


_STRING = "key long, string long, doc long, text_hash long, start long, end long"
_NAMES = [x.split()[0] for x in _STRING.split(", ")]


def _firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each part of the pieces: the strings that don't occur earlier in it, and spans (without key and string) of those that do."""
    for batch in slices(batches, 4):
        order = np.lexsort([batch.column(k).to_numpy() for k in (3, 2, 1)])
        batch = batch.take(pa.array(order))
        key, doc, text_hash, start = (batch.column(k).to_numpy() for k in range(4))
        data, bounds = buffers(batch.column(4))
        count = np.diff(bounds) - LENGTH + 1
        text = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        string = strings(data, LENGTH)[bounds[text] + offset]
        key, doc, text_hash, at = key[text], doc[text], text_hash[text], start[text] + offset
        _, first, which = np.unique(string, return_index=True, return_inverse=True)
        origin = first[which]
        # Rows that repeat a document bring the same place twice.
        later = (at != at[origin]) | (doc != doc[origin]) | (text_hash != text_hash[origin])
        spans = runs(doc[later], text_hash[later], at[later])
        none = pa.nulls(len(spans[0]), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, *spans], _NAMES)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[first], string[first].view(np.int64), doc[first], text_hash[first], at[first], at[first] + LENGTH)], _NAMES)


def _crowded(pieces: DataFrame, folder: str) -> DataFrame:
    """Spans (doc, text_hash, start, end) of repeated strings among pieces whose keys are too large for one task."""
    found = saved(pieces.mapInArrow(_firsts, _STRING), f"{folder}/strings")
    where = F.struct("doc", "text_hash", "start")
    known = found.where("string is not null")
    again = known.groupBy("key", "string").agg(F.min(where).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = known.join(again, ["key", "string"]).where(where != F.col("first"))
    return found.where("string is null").select("doc", "text_hash", "start", "end").union(later.select("doc", "text_hash", "start", "end"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept text of (doc, text, spans)."""
    for batch in slices(batches, 1):
        data, texts = buffers(batch.column(1))
        rows = []
        for i, spans in enumerate(batch.column(2).to_pylist()):
            own, at, runs, removed, kept = data[texts[i] : texts[i + 1]], 0, 0, 0, []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not runs:
                    kept.append(own[at : span["start"]])
                    runs, at = runs + 1, span["start"]
                removed += max(0, span["end"] - at)
                at = max(at, span["end"])
            kept.append(own[at:])
            left = np.concatenate(kept).tobytes()
            rows.append((len(own), removed, runs, hashlib.sha256(left).hexdigest(), left))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _emptied(table: DataFrame, path: str) -> None:
    """Puts an empty table in the place of one that this run saved and that nothing reads again."""
    table.sparkSession.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)


def without_repeats(documents: DataFrame, together: int = _MERGED) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) for each row of ``documents`` (doc_id, text).

    Null texts are empty.  Rows that repeat both an id and its text count as
    one document and lose the same bytes.  Anchors with ``together`` bytes or
    more are spread over tasks.
    """
    folder = run_folder(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
    every = saved(texts.mapInArrow(_segments, _SEGMENT), f"{folder}/segments")
    # Most anchors occur once; they go before anything wider is shuffled.
    shared = every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops = 1").select("anchor")
    found = saved(every.join(shared, "anchor", "left_semi"), f"{folder}/shared")
    _emptied(every, f"{folder}/segments")

    where = F.struct("doc", "text_hash", "start")
    firsts = found.groupBy("anchor", "digest").agg(F.min(where).alias("first"), F.max(where).alias("last"), F.max("strings").alias("strings"), F.max("loops").alias("loops"))
    firsts = saved(firsts, f"{folder}/firsts")
    again = firsts.where("first <> last").select("anchor", "digest", "first")
    copies = found.join(again, ["anchor", "digest"]).where(where != F.col("first")).select("doc", "text_hash", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    copies = saved(copies, f"{folder}/copies")
    _emptied(found, f"{folder}/shared")

    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops = 1").select("anchor")
    spans = firsts.join(mixed, "anchor").groupBy("first.doc", "first.text_hash").agg(F.collect_list(F.struct("first.start", "strings")).alias("spans"))
    pieces = texts.join(spans, ["doc", "text_hash"]).select("doc", "text_hash", "text", "spans").mapInArrow(_cut, "key long, doc long, text_hash long, start long, bytes binary, loops long")
    pieces = saved(pieces, f"{folder}/pieces")
    _emptied(firsts, f"{folder}/firsts")

    # Most large anchors fall apart into small keys; the others are never brought together.
    large = saved(pieces.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") >= together).select("key"), f"{folder}/large")
    if not large.isEmpty():
        copies = copies.union(_crowded(pieces.join(large, "key", "left_semi"), folder))
        pieces = pieces.join(large, "key", "left_anti")
    alone = F.count("*").over(Window.partitionBy("key"))
    merged = pieces.withColumn("n", alone).where("n > 1 or loops = 1").drop("n").sortWithinPartitions("key").mapInArrow(_merged, "doc long, text_hash long, start long, end long")
    removed = saved(merged.union(copies).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans")), f"{folder}/spans")
    return texts.join(removed, ["doc", "text_hash"], "left").select("doc", "text", "spans").mapInArrow(
        _apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
