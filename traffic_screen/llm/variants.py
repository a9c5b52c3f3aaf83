"""Spelling variants: words that differ by one character, found by sorting their rotations.

With an end mark behind it, a word of n letters has n + 1 rotations.  Turn it so
that an edited letter comes last, and what stands before that letter is the
same for every word that has another letter there, or none::

    colour$   ->   r$colo|u     our$co|l     ...
    colur$    ->   r$col|u      ur$co|l      ur$col      ...

So sorted rotations bring near words together: a shared beginning and one last
letter, or nothing, behind it.  A group holds at most one word for each letter
of the alphabet and one that lacks the letter, however common the words are.

Rotations of a word take the square of its length.  Very long words, mostly junk
without spaces, are compared by halves instead: one edit leaves the first or
the last half as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.session import run_folder

LETTERS = r"A-Za-zÀ-ÿ"
#: Least code points and occurrences of a word, and how many times as frequent its usual form must be.
SHORTEST, RAREST, DOMINANT = 7, 2, 10
#: Words with more code points than this are compared by halves.
LONG = 64
#: Marks the end of a word in its rotations, as ``$`` does above; words don't hold it.
MARK = "\0"
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_with_slips(documents: DataFrame) -> DataFrame:
    """(word) for each long enough run of letters, with a slip of the pen in one of 31.

    Runs are maximal and lower-cased in A-Z.  Whether a run loses a letter, and
    which, follows from the checksum of document and run, so every occurrence of
    a run in a document is spelt alike.  A null text has no words.
    """
    runs = F.regexp_extract_all(F.translate("text", *_LOWER), F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))
    run = documents.select("doc_id", F.explode(runs).alias("run"))
    run = run.withColumn("h", F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run").cast("binary")))
    at = F.pmod("h", F.length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return run.select(F.when(F.col("h") % 31 == 0, slipped).otherwise(F.col("run")).alias("word")).where(F.length("word") >= SHORTEST)


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row for each distinct word that occurs at least twice: word, form, root, n, n_near, form_n.

    ``words`` has one row for each occurrence, in a column ``word``; other columns
    are ignored, and so are nulls.  Near words differ by exactly one inserted,
    deleted or replaced code point; ``n_near`` counts them.  ``form`` is the most
    frequent near word (ties: the smallest in code-point order) if it occurs at
    least ten times as often, with ``form_n`` occurrences; else null.  ``root`` is
    where the forms lead from word to word.  No words give no rows.
    """
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "variants")
    words.where("word is not null").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= RAREST).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    near = _near_by_rotation(counted).unionByName(_near_by_halves(counted))
    near = near.groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))
    usual = F.when(-F.col("best.less") >= DOMINANT * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))
    counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual.alias("u")).select(
        "word", "n", "n_near", "u.*"
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_by_rotation(counted: DataFrame) -> DataFrame:
    """(word, found, best) from groups of rotations that agree up to an edited last letter.

    A group's rows share ``head``; ``last`` is the edited letter, empty for the
    word that has none there.  Deleting any letter of a run of equal ones gives
    the same shorter word, so only the first of a run counts as deleted.
    """
    length = F.length("word")
    turned = counted.where(length <= LONG).withColumn("at", F.explode(F.sequence(F.lit(0), length)))
    ahead = F.substr("word", F.lit(1), F.col("at"))
    edited = F.struct(F.concat(F.substr("word", F.col("at") + 2), F.lit(MARK), ahead).alias("head"), F.substr("word", F.col("at") + 1, F.lit(1)).alias("last"))
    whole = F.struct(F.concat(F.substr("word", F.col("at") + 1), F.lit(MARK), ahead).alias("head"), F.lit("").alias("last"))
    rotations = turned.select("n", F.inline(F.when(F.col("at") < length, F.array(edited, whole)).otherwise(F.array(whole))))
    groups = rotations.groupBy("head").agg(F.collect_list(F.struct("last", "n")).alias("members")).where(F.size("members") > 1)

    behind = F.substring_index("head", MARK, 1)
    word = lambda last: F.concat(F.substring_index("head", MARK, -1), last, behind)
    first_of_run = lambda last: ~F.endswith(F.substring_index(F.col("head"), MARK, -1), last)
    are_near = lambda a, b: (a != b) & F.when(a == "", first_of_run(b)).when(b == "", first_of_run(a)).otherwise(True)
    others = lambda m: F.filter("members", lambda o: are_near(m["last"], o["last"]))
    found = F.transform("members", lambda m: F.struct(word(m["last"]).alias("word"), _best(others(m), lambda o: word(o["last"])).alias("near")))
    return groups.select(F.inline(found)).where("near.found > 0").select("word", "near.*")


def _best(near: Column, word) -> Column:
    """How many near words there are, and the most frequent one."""
    ranked = F.transform(near, lambda o: F.struct((-o["n"]).alias("less"), word(o).alias("word")))
    return F.struct(F.size(near).alias("found"), F.array_min(ranked).alias("best"))


def _near_by_halves(counted: DataFrame) -> DataFrame:
    """(word, found, best) for pairs with at least one very long word.

    A word meets words of its own length and, as the longer one, words that lack
    one letter: both have the same first or the same last half of the shorter.
    """
    long = counted.where(F.length("word") >= LONG).withColumn("length", F.length("word"))
    shorter = long.withColumn("extra", F.lit(0)).unionByName(long.withColumn("extra", F.lit(1)))
    size = F.col("length") - F.col("extra")
    half = F.floor(size / 2).cast("int")
    first, last = F.substr("word", F.lit(1), half), F.substr("word", F.col("length") - (size - half) + 1)
    keyed = shorter.select("word", "n", "length", "extra", size.alias("size"), F.explode(F.array(F.concat(F.lit("<"), first), F.concat(F.lit(">"), last))).alias("half"))
    keyed = keyed.withColumn("half", F.sha2("half", 256))
    a = keyed.where("extra = 0").select("size", "half", F.struct("word", "n").alias("a"))
    b = keyed.select("size", "half", F.struct("word", "n").alias("b"), "extra")
    apart = F.when(F.col("extra") == 1, True).otherwise(F.col("a.word") < F.col("b.word"))
    too_long = F.greatest(F.length("a.word"), F.length("b.word")) > LONG
    pairs = a.join(b, ["size", "half"]).where(apart & too_long & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b").distinct()
    both = pairs.union(pairs.select("b", "a"))
    return both.select(F.col("a.word").alias("word"), F.lit(1).alias("found"), F.struct((-F.col("b.n")).alias("less"), F.col("b.word").alias("word")).alias("best"))


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """(word, root) by pointer jumping; a form is ten times as frequent as its word, so the paths are short and have no loops."""
    spark, step = links.sparkSession, 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        jumped.write.parquet(f"{folder}/roots-{step}")
        jumped = spark.read.parquet(f"{folder}/roots-{step}")
        links, step = jumped.select("word", "root"), step + 1
        if jumped.where("moved").isEmpty():
            return links
