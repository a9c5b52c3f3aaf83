"""Mixing document sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end and cut into blocks.  A source is
read in passes; every pass visits its blocks in a pseudorandom order, so a
block is repeated only after all others were used as often.  Slots fall on
output shards by a hash, which makes a source's counts per shard a multinomial
draw whose total is the source's target.  Blocks and slots meet in a join on
the block's index.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_screen.session import run_folder

#: Words of a block, and slots of an output shard on average.
BLOCK_WORDS, SHARD_SLOTS = 64, 1024
#: Hash slices of a source, each numbered in a task of its own.
SLICES = 4096
#: Slots made from one row.
_RUN = 8192
#: Primes for the strides of the block orders; a stride must not divide a source's number of blocks.
_STRIDES = "array(998244353L, 999999937L, 1000000007L, 1000000009L, 1000000021L)"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(no, source, source_size, target) for each source of ``sized`` (source, size).

    Sources in code point order, null last, take the weights in turn.  Targets
    share ``share`` times all words by weight, none above ``most`` times its
    source; what a capped source leaves goes to the others by weight.
    """
    every = Window.partitionBy()
    number = F.row_number().over(every.orderBy(F.asc_nulls_last("source")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("no", number)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") - 1) % len(weights) + 1)
    capped = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources in the order in which a rising level of words per weight meets their caps; the level sought is the highest.
    by_cap = every.orderBy(F.col("cap") / F.col("weight"), "no")
    left = F.sum("source_size").over(every) * share - (F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    target = F.least("cap", F.col("weight") * F.max("level").over(every))
    return capped.withColumn("level", level).select("no", "source", "source_size", target.alias("target"))


def mixture(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents`` (doc_id, text, source): a row per document, and the words each shard takes from it.

    The first table has doc_id, size, source_size, target and row (which tells
    rows apart that repeat an id).  The second has row keys and shard, slot,
    from_word and words: the run of the document's words that the slot holds.
    Null, empty and blank texts have size 0 and are never taken.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mixture")
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    source_targets(sized, weights, share, most).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    # Where each document starts in its source: offsets of slices, then offsets within a slice.
    cut = sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "no", "source_size", "target", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")
    )
    before = Window.partitionBy("no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = cut.groupBy("no", "slice").agg(F.sum("size").alias("n")).select("no", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("no", "slice").orderBy("doc_id", "size")
    placed = (
        cut.withColumn("row", F.row_number().over(inside))
        .withColumn("at", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(bases, ["no", "slice"])
        .select("no", "slice", "row", "doc_id", "size", "source_size", "target", (F.col("at") + F.col("base")).alias("start"))
    )
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    pieces = (
        placed.where("size > 0")
        .select("no", "slice", "row", "start", "size", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block"))
        .selectExpr(
            "no", "slice", "row", "start", "block",
            f"greatest(start - block * {BLOCK_WORDS}, 0) as head",
            f"least(start + size - block * {BLOCK_WORDS}, {BLOCK_WORDS}) as tail",
        )
    )
    taken = (
        # Slots come from a few source rows but grow with the documents; a broadcast would, too.
        pieces.join(_slots(sources).hint("merge"), ["no", "block"])
        .where("head < room")
        .selectExpr("no", "slice", "row", "shard", "slot", f"block * {BLOCK_WORDS} + head - start as from_word", "least(tail, room) - head as words")
    )
    return placed, taken


def _slots(sources: DataFrame) -> DataFrame:
    """(no, slot, block, room, shard): which block of its source fills each slot, and how many of the block's words it takes."""
    # The last, shorter block comes first in every pass, so what a number of slots holds is known beforehand.
    counted = (
        sources.where("source_size > 0 and target >= 1")
        .selectExpr("no", "source_size", "cast(target as long) as words", f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS} as blocks")
        .selectExpr("*", f"source_size - (blocks - 1) * {BLOCK_WORDS} as short", "words div source_size as passes", "words % source_size as rest")
        .selectExpr("*", f"if(rest >= short, 1 + (rest - short) div {BLOCK_WORDS}, 0) as extra")
        .selectExpr("*", f"rest - if(extra > 0, short + (extra - 1) * {BLOCK_WORDS}, 0) as odd", "passes * blocks + extra as full")
        .selectExpr("*", "full + if(odd > 0, 1, 0) as slots", f"filter({_STRIDES}, p -> blocks % p <> 0) as strides")
        .selectExpr("no", "blocks", "full", "odd", "slots", "element_at(strides, cast(pmod(xxhash64(no), size(strides)) as int) + 1) as stride")
    )
    shards = counted.agg(F.ceil(F.sum("slots") / SHARD_SLOTS).alias("shards"))
    return (
        counted.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_RUN})")))
        .repartition("no", "run")
        .withColumn("slot", F.explode(F.expr(f"sequence(run * {_RUN}, least((run + 1) * {_RUN}, slots) - 1)")))
        .join(F.broadcast(shards))  # one row
        .selectExpr(
            "no", "slot",
            "(blocks - 1 + (slot % blocks) * stride) % blocks as block",
            f"if(slot = full, odd, {BLOCK_WORDS}) as room",
            "pmod(xxhash64(no, slot), shards) as shard",
        )
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken, a row for each input row."""
    placed, taken = mixture(documents)
    sums = taken.groupBy("no", "slice", "row").agg(F.sum("words").alias("taken"))
    return placed.join(sums, ["no", "slice", "row"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
