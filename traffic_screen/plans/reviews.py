"""Analyst verdicts: the current verdict per address, review work, and how well the rules agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_screen.config import SLIDING
from traffic_screen.functions.rules import click_ratio
from traffic_screen.operators import activity as act
from traffic_screen.operators import blocklist as bl
from traffic_screen.plans.activity import known_events
from traffic_screen.plans.detection import detect
from traffic_screen.sources.tables import bot_detections, ip_reviews

# Threshold grid the sweep evaluates, each list ascending.
SWEEP_MAX_EVENTS = (100, 200, 400, 700, 1000)
SWEEP_MAX_CLICK_RATIO = (2, 3, 4, 5, 6)
SWEEP_MAX_CATEGORIES = (3, 4, 5, 6, 8)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per address: verdict and time of its latest review that has a verdict, and all its reviews."""
    with_verdict = F.when(F.col("verdict").isNotNull(), F.struct("reviewed_at", "review_id", "verdict"))
    return (
        reviews.groupBy("ip")
        .agg(F.max(with_verdict).alias("__l"), F.count("*").alias("reviews"))
        .where(F.col("__l").isNotNull())
        .select("ip", "__l.verdict", "__l.reviewed_at", "__l.review_id", "reviews")
    )


def latest_review_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return latest_reviews(ip_reviews(spark, folder)).select("ip", "verdict", "reviewed_at", "reviews")


def labelled_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose latest verdict is 'bot' (label 1) or 'human' (label 0)."""
    return (
        latest_reviews(ip_reviews(spark, folder))
        .where(F.col("verdict").isin("bot", "human"))
        .select("ip", (F.col("verdict") == "bot").cast("int").alias("label"), "review_id")
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Detected addresses no analyst has given a verdict yet."""
    det = bot_detections(spark, folder)
    reviewed = ip_reviews(spark, folder).where(F.col("verdict").isNotNull()).select("ip")
    per_ip = (
        det.select("ip", "date_create", "source_stream", "expires_at", "batch_id")
        .distinct()
        .groupBy("ip")
        .agg(F.count("*").alias("detections"), F.max("date_create").alias("last_detected"))
    )
    return per_ip.join(reviewed, "ip", "left_anti")


def disputed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses blocked at the log's last write whose latest verdict is 'human'."""
    det = bot_detections(spark, folder)
    blocked = bl.active_blocklist(det, bl.last_write(det))
    human = latest_reviews(ip_reviews(spark, folder)).where(F.col("verdict") == "human")
    return blocked.join(human.select("ip", "reviewed_at"), "ip").select(
        "ip", "date_create", "expires_at", "reviewed_at"
    )


def rule_agreement_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall of each rule (and of any rule) against analyst verdicts."""
    flags = detect(spark, folder).groupBy("ip").agg(
        F.max("r1").alias("r1"), F.max("r2").alias("r2"), F.max("r3").alias("r3"), F.lit(True).alias("any")
    )
    labelled = labelled_ips(spark, folder).join(flags, "ip", "left")
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(False)).alias("pred")) for r in ("r1", "r2", "r3", "any")])
    per_rule = labelled.select("label", F.explode(rules).alias("x")).select("label", "x.*")
    pos, pred = F.col("label") == 1, F.col("pred")
    counts = per_rule.groupBy("rule").agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )
    return _with_rates(counts, include_tn=True)


def _with_rates(counts: DataFrame, include_tn: bool) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    cols = ["rule", "tp", "fp", "fn"] + (["tn"] if include_tn else [])
    return counts.select(*cols, precision.alias("precision"), recall.alias("recall"))


def _level(col: str, grid: tuple[int, ...]) -> F.Column:
    """How many grid values the column exceeds (grid ascending)."""
    return sum((F.col(col) > g).cast("int") for g in grid)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged addresses and agreement with verdicts for every threshold combination of the grid.

    Each address is reduced to its worst window on each metric, then to how
    many grid values that worst value exceeds.  Addresses are counted per
    (label, levels); that table has at most 3 * 6 * 6 * 6 rows whatever the
    traffic, and each of its rows is checked against the 125 grid points.
    """
    wa = act.window_activity(known_events(spark, folder), SLIDING, categories="count", last_event_ts=False)
    worst = wa.groupBy("ip").agg(
        F.max(F.col("clicks") + F.col("views")).alias("ev"),
        F.max(click_ratio()).alias("ratio"),
        F.max("n_categories").alias("cats"),
    )
    labels = labelled_ips(spark, folder).select("ip", "label")
    levels = (
        worst.join(labels, "ip", "full_outer")
        .select(
            F.col("label"),
            F.coalesce(_level("ev", SWEEP_MAX_EVENTS), F.lit(0)).alias("le"),
            F.coalesce(_level("ratio", SWEEP_MAX_CLICK_RATIO), F.lit(0)).alias("lr"),
            F.coalesce(_level("cats", SWEEP_MAX_CATEGORIES), F.lit(0)).alias("lc"),
            F.col("ev").isNotNull().alias("has_traffic"),
        )
        .groupBy("label", "le", "lr", "lc", "has_traffic")
        .agg(F.count("*").alias("n"))
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(e).alias("max_events"),
                F.lit(r).alias("max_click_ratio"),
                F.lit(c).alias("max_categories"),
                F.lit(i).alias("i"),
                F.lit(j).alias("j"),
                F.lit(k).alias("k"),
            )
            for i, e in enumerate(SWEEP_MAX_EVENTS)
            for j, r in enumerate(SWEEP_MAX_CLICK_RATIO)
            for k, c in enumerate(SWEEP_MAX_CATEGORIES)
        ]
    )
    evaluated = levels.select("*", F.explode(grid).alias("g")).select("*", "g.*").drop("g")
    pred = (F.col("le") > F.col("i")) | (F.col("lr") > F.col("j")) | (F.col("lc") > F.col("k"))
    return evaluated.groupBy("max_events", "max_click_ratio", "max_categories").agg(
        F.coalesce(F.sum(F.when(pred & F.col("has_traffic"), F.col("n"))), F.lit(0)).alias("flagged_ips"),
        F.coalesce(F.sum(F.when(pred & (F.col("label") == 1), F.col("n"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(pred & (F.col("label") == 0), F.col("n"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(~pred & (F.col("label") == 1), F.col("n"))), F.lit(0)).alias("fn"),
    )


# DuckDB reference SQL over the same tables, used by the tests as an independent statement of each result.
LATEST_REVIEW_PER_IP_SQL = """
SELECT ip, verdict, reviewed_at, reviews FROM (
  SELECT ip, verdict, reviewed_at, count(*) OVER (PARTITION BY ip) AS reviews,
         row_number() OVER (PARTITION BY ip ORDER BY verdict IS NULL, reviewed_at DESC, review_id DESC) AS rn
  FROM ip_reviews)
WHERE rn = 1 AND verdict IS NOT NULL
"""

REVIEW_QUEUE_SQL = """
SELECT ip, count(*) AS detections, max(date_create) AS last_detected
FROM (SELECT DISTINCT ip, date_create, source_stream, expires_at, batch_id FROM bot_detections)
WHERE ip NOT IN (SELECT ip FROM ip_reviews WHERE verdict IS NOT NULL)
GROUP BY ip
"""
