"""Sketch-based queries against exact answers, and the learned score on held-out verdicts."""

import datetime as dt

from pyspark.sql import functions as F

from traffic_screen.plans import activity, approx, classifier, reviews


def test_distinct_ips_per_minute_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = activity.known_events(spark, folder).groupBy((F.unix_seconds("ts") / 60).cast("long").alias("m")).agg(
        F.count_distinct("ip").alias("exact")
    )
    est = approx.approx_distinct_ips_per_minute(spark, folder).select(
        (F.unix_seconds("minute") / 60).cast("long").alias("m"), "ips"
    )
    joined = exact.join(est, "m", "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("ips").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("ips") - F.col("exact")) > F.greatest(F.col("exact") * 0.05, F.lit(2)))
    assert bad.count() == 0


def test_heavy_hitters_exact_enough(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = activity.known_events(spark, folder)
    n = events.count()
    counts = {r.ip: r.c for r in events.groupBy("ip").agg(F.count("*").alias("c")).collect()}
    got = {r.ip: r.events for r in approx.approx_heavy_hitter_ips(spark, folder).collect()}
    assert {ip for ip, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[ip] >= 0.004 * n and abs(got[ip] - counts[ip]) <= 0.001 * n for ip in got)


def test_window_size_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wa = activity.window_activity(spark, folder).select(
        F.floor(F.unix_seconds("window_start") / 3600).alias("h"), (F.col("clicks") + F.col("views")).alias("v")
    )
    values = {}
    for r in wa.collect():
        values.setdefault(r.h, []).append(r.v)
    for r in approx.approx_window_size_quantiles(spark, folder).collect():
        vs = values[int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600]
        assert r.n == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            below = sum(v < est for v in vs) / len(vs)
            at_or_below = sum(v <= est for v in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def _auc(pairs):
    pairs = sorted(pairs)
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(label for _, label in pairs)
    neg = len(pairs) - pos
    return (sum(r for r, (_, label) in zip(ranks, pairs) if label == 1) - pos * (pos + 1) / 2) / (pos * neg)


def test_learned_score_ranks_held_out_verdicts(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = classifier.learned_bot_classifier(spark, folder)
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == activity.known_events(spark, folder).select("ip").distinct().count()
    held_out = reviews.labelled_ips(spark, folder).where(F.col("review_id") % classifier.HOLD_OUT_MODULUS == 0)
    pairs = [(r.score, r.label) for r in scores.join(held_out, "ip").collect()]
    assert len(pairs) >= 100
    assert _auc(pairs) >= 0.75


def test_training_does_not_sum_up_the_traffic_again(spark, data_dir, capsys):
    classifier.learned_bot_classifier(spark, f"{data_dir}/sf0.01").explain()
    assert "wire_events.parquet" not in capsys.readouterr().out
