"""Near-duplicate documents by SuperMinHash signatures.

A document's set holds its distinct runs of five words.  Each element of a set
draws ranks from one random permutation of the signature's slots, level by
level, and stops as soon as no slot can still improve.  Such correlated ranks
estimate similarity with less variance than independent minima.  Bands of the
signature give candidate links, full sets confirm them, and linked documents
form groups.

Documents with equal sets are one node from the start.  In a bucket of a band
all nodes are compared with one leader rather than with each other.  How many
signature slots each shares with the leader tells which of them can't be
similar to one another; that parts the bucket, and each part that still holds
several groups gets a new leader.  What is left after a few rounds is compared
with whatever shares its rare shingles, so that no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.llm.components import connected_components
from traffic_screen.llm.words import U64, mix, shingles, slices
from traffic_screen.session import run_folder

#: Signature slots, in bands of four: a pair at similarity 0.75 shares none of the 32 bands with odds of 5 in a million.
SLOTS, BAND = 128, 4
#: Words of a shingle, and the least similarity of a link in hundredths.
SHINGLE, SIMILAR = 5, 75
#: Equal slots without which a pair isn't compared in full: at similarity 0.75 fewer have odds below one in a million.
ALIKE = 72
#: Rounds of leaders before the search by rare shingles.
ROUNDS = 2
#: Elements whose permutations are laid out at a time.
_TOGETHER = 1 << 17
_LEVELS = mix(np.arange(1, SLOTS + 1, dtype=U64))


def super_minhash(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of sets that lie end to end: for each slot the least (level + fraction) that reached it.

    At each level every element of a set draws the next slot of its own random
    permutation.  Later levels can't lower what earlier ones reached, so a set
    is done once all of its slots are filled; most sets need few levels.
    """
    sizes = np.diff(bounds)
    signatures = np.full((len(sizes), SLOTS), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _reach(signatures, owner, elements, 0, None)
    unfilled = np.flatnonzero((sizes > 0) & (signatures.max(axis=1) >= 1))
    for part in np.split(unfilled, np.flatnonzero(np.diff(np.cumsum(sizes[unfilled]) // _TOGETHER)) + 1):
        mine = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in part]) if len(part) else part
        _deepen(signatures, owner[mine], elements[mine])
    return signatures


def _reach(signatures: np.ndarray, owner: np.ndarray, elements: np.ndarray, level: int, ranks: np.ndarray | None) -> np.ndarray:
    """Draw every element's slot at ``level`` and lower the signatures; returns the drawn positions."""
    draw = mix(elements + _LEVELS[level])
    pick = level + ((draw & U64(0xFFFF)) * U64(SLOTS - level) >> U64(16)).astype(np.int64)
    slot = pick if ranks is None else ranks[np.arange(len(pick)), pick]
    np.minimum.at(signatures.reshape(-1), owner * SLOTS + slot, level + (draw >> U64(16)).astype(np.float64) * 2.0**-48)
    return pick


def _deepen(signatures: np.ndarray, owner: np.ndarray, elements: np.ndarray) -> None:
    """The levels after the first, for sets whose slots are not all filled yet."""
    ranks = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(elements), 1))
    rows, pick = np.arange(len(elements)), None
    for level in range(SLOTS):
        if level == 0:
            draw = mix(elements + _LEVELS[0])
            pick = ((draw & U64(0xFFFF)) * U64(SLOTS) >> U64(16)).astype(np.int64)
        else:
            pick = _reach(signatures, owner, elements, level, ranks)
        moved = ranks[rows, pick]
        ranks[rows, pick] = ranks[:, level]
        ranks[:, level] = moved
        going = signatures.max(axis=1)[owner] >= level + 1
        if not going.any():
            return
        if going.mean() < 0.8:
            owner, elements, ranks = owner[going], elements[going], ranks[going]
            rows = rows[: len(owner)]


def set_ids(elements: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 128-bit fingerprint of each set; None for an empty one."""
    full = np.flatnonzero(np.diff(bounds))
    out: list[bytes | None] = [None] * (len(bounds) - 1)
    if len(full):
        two = np.stack([np.add.reduceat(mix(x), bounds[full]) for x in (elements, elements ^ U64(0x5851F42D4C957F2D))], axis=1)
        for i, x in zip(full, two, strict=True):
            out[i] = x.tobytes()
    return out


_SIGNED = "id long, n_shingles long, node binary, bands array<long>, sketch binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        elements, bounds = shingles(batch.column(1), SHINGLE)
        slots = super_minhash(elements, bounds).view(U64).reshape(batch.num_rows, -1, BAND)
        keys = np.tile(_LEVELS[: SLOTS // BAND], (batch.num_rows, 1))
        for k in range(BAND):
            keys = mix(keys ^ slots[:, :, k])
        bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), SLOTS // BAND).cast(pa.list_(pa.int64()))
        sketches = mix(slots.reshape(-1, SLOTS)).astype(np.uint8)  # a byte of each slot is enough to tell equal ones
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(set_ids(elements, bounds), pa.binary()), bands, pa.array([x.tobytes() for x in sketches], pa.binary())],
            ["id", "n_shingles", "node", "bands", "sketch"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, node, sketch, leader, its sketch) with the number of equal slots in place of the leader's sketch."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, SLOTS) for k in (2, 4))
        equal = pa.array((one == two).sum(axis=1), pa.int32())
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(4)), equal], ["part", "node", "sketch", "leader", "equal"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of candidate pairs (a, b, text_a, text_b), those whose full sets are similar enough."""
    leader, leader_id = None, None
    for batch in slices(batches, 2):
        a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        elements, bounds = shingles(batch.column(2), SHINGLE)
        ids, keep = set_ids(elements, bounds), []
        for i, own in enumerate(ids):
            if b[i] != leader_id:  # neighbouring pairs mostly share their leader
                leader, whole = shingles(batch.column(3).slice(i, 1), SHINGLE)
                leader_id = set_ids(leader, whole)[0]
            # Texts were found by document id; where ids repeat, another text can come along.
            if own != a[i] or leader_id != b[i]:
                continue
            mine = elements[bounds[i] : bounds[i + 1]]
            common = len(np.intersect1d(mine, leader, assume_unique=True))
            if 100 * common >= SIMILAR * (len(mine) + len(leader) - common):
                keep.append(i)
        yield pa.RecordBatch.from_arrays([pa.array([a[i] for i in keep], pa.binary()), pa.array([b[i] for i in keep], pa.binary())], ["a", "b"])


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept, a row for each input row.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document with that id.  Texts without words (null, empty, blanks) have no
    shingles and stay alone; texts of fewer than five words count as one
    shingle.  Rows that repeat an id count as one document in the result's
    groups, whichever text they hold.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(_sign, _SIGNED).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    first = signed.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
    first.select("node", "first.*").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    bands = nodes.select(F.explode("bands").alias("part"), "node")
    shared = bands.join(bands.groupBy("part").count().where("count > 1").select("part"), "part")
    shared.join(nodes.select("node", "sketch"), "node").select("part", "node", "sketch").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    # Written first, so that Spark knows its size and leaves the texts where they are if it is small.
    nodes.select("node", "id").join(parts.select("node").distinct(), "node").write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    wanted.join(texts.join(wanted.select("id"), "id", "left_semi"), "id").select("node", "id", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    links = spark.createDataFrame([], "a binary, b binary")
    groups = spark.createDataFrame([], "node binary, component binary")
    for number in range(ROUNDS):
        place = f"{folder}/round-{number}"
        _meet_leaders(parts, number).write.parquet(f"{place}/met")
        met = spark.read.parquet(f"{place}/met")
        pairs = _apart(met.where(F.col("equal") >= ALIKE).select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), groups)
        links = links.union(_confirmed(texts, pairs, place))
        groups = connected_components(spark, links, place)
        _still_mixed(_divided(met), groups).write.parquet(f"{place}/parts")
        parts = spark.read.parquet(f"{place}/parts")
        if parts.isEmpty():
            break
    else:
        # What is outside a part's largest group may link with any text of the part.
        sizes = parts.groupBy("part", "component").count().groupBy("part").agg(F.max(F.struct("count", "component")).alias("m"))
        mixed = parts.join(sizes.select("part", F.col("m.component").alias("main")), "part")
        pool = mixed.groupBy("node").agg(F.xxhash64(F.min("component")).alias("part"), F.max(F.col("component") != F.col("main")).cast("long").alias("apart"))
        known = pool.join(nodes.select("node", "id"), "node")
        pairs = _rare_in_common(texts.join(pool, "node").select("id", "part", "apart", "text"))
        pairs = pairs.join(known.select(F.col("node").alias("a"), F.col("id").alias("one")), "one").join(known.select(F.col("node").alias("b"), F.col("id").alias("two")), "two")
        links = links.union(_confirmed(texts, pairs.select("a", "b"), f"{folder}/rest"))
        groups = connected_components(spark, links, f"{folder}/rest")

    # Every row's group, by node; ids that repeat across nodes join those nodes' rows only by their value.
    member = signed.select("id", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = member.where("node is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return member.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _meet_leaders(parts: DataFrame, number: int) -> DataFrame:
    """Every node of each part (part, node, sketch) but the part's leader, with the slots it shares with that leader."""
    order = F.struct(F.xxhash64("node", F.lit(number)).alias("order"), "node", "sketch")
    leaders = parts.groupBy("part").agg(F.min(order).alias("first")).select("part", F.col("first.node").alias("leader"), F.col("first.sketch").alias("its_sketch"))
    both = parts.join(leaders, "part").where("node <> leader").select("part", "node", "sketch", "leader", "its_sketch")
    return both.mapInArrow(_compare, "part long, node binary, sketch binary, leader binary, equal int")


def _divided(met: DataFrame) -> DataFrame:
    """Parts (part, node, sketch) in which all nodes that can still be similar meet again, leaders left out.

    Two nodes that differ in at most SLOTS - ALIKE slots share almost equally
    many with any leader.  So nodes near the leader and nodes far from it go
    separate ways, and only those between go both.
    """
    near, far = SLOTS - ALIKE - 6, SLOTS - 22  # no further apart than SLOTS - ALIKE
    reach = met.groupBy("part").agg(F.min("equal").alias("least"), F.max("equal").alias("most"))
    above = F.when((F.col("most") > far) & (F.col("equal") >= near), F.lit(1))
    below = F.when(((F.col("most") <= far) | (F.col("least") < near)) & (F.col("equal") <= far), F.lit(0))
    sides = F.explode(F.array_compact(F.array(above, below))).alias("side")
    return met.join(reach, "part").select("part", "node", "sketch", sides).select(F.xxhash64("part", "side").alias("part"), "node", "sketch")


def _still_mixed(parts: DataFrame, groups: DataFrame) -> DataFrame:
    """The parts that hold nodes of several groups, with each node's group."""
    placed = parts.join(groups, "node", "left").select("part", "node", "sketch", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("part").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one <> other")
    return placed.join(mixed.select("part"), "part")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes aren't in one group yet."""
    one, two = (groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    return pairs.join(one, "a", "left").join(two, "b", "left").where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b")


def _rare_in_common(texts: DataFrame) -> DataFrame:
    """Pairs (one, two) of texts (id, part, apart, text) in different parts that can be similar, one of them set apart.

    With its shingles in order of rarity, a similar pair must meet early in
    both: whatever comes before the first common shingle is missing from the
    other text.  Copies of one text share nearly all they have, but their rare
    shingles are their own edits, so this leaves few pairs of a large group.
    """
    elements = texts.mapInArrow(_elements, "id long, part long, apart long, n long, shingle long")
    known = elements.withColumn("texts", F.count("*").over(Window.partitionBy("shingle")))
    order = Window.partitionBy("id", "part", "n").orderBy("texts", "shingle")
    early = known.withColumn("at", F.row_number().over(order) - 1).where(f"texts > 1 and 100 * (n - at) >= {SIMILAR} * n")
    one, two = (early.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in ("id", "part", "apart", "n", "at"))) for k in (1, 2))
    met = f"{100 + SIMILAR} * least(n_1 - at_1, n_2 - at_2) >= {SIMILAR} * (n_1 + n_2)"
    both = one.where("apart_1 = 1").join(two, (one["shingle"] == two["shingle"]) & F.expr(f"part_1 <> part_2 and (apart_2 = 0 or id_1 < id_2) and {met}"))
    return both.select(F.col("id_1").alias("one"), F.col("id_2").alias("two")).distinct()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 3):
        runs, bounds = shingles(batch.column(3), SHINGLE)
        sizes = np.diff(bounds)
        row = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k).take(row) for k in range(3)), pa.array(np.repeat(sizes, sizes), pa.int64()), pa.array(runs.view(np.int64))], ["id", "part", "apart", "n", "shingle"]
        )


def _confirmed(texts: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Of candidate pairs (a, b), the links, saved in ``folder``; ``texts`` holds each node's text."""
    one, two = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    both.mapInArrow(_confirm, "a binary, b binary").write.parquet(f"{folder}/links")
    return texts.sparkSession.read.parquet(f"{folder}/links")
