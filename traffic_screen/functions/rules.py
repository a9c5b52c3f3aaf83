"""The three bot rules as column expressions.

A window is a bot when it has more events than ``max_events``, when its
integer clicks-per-view quotient (views counted as at least one) exceeds
``max_click_ratio``, or when it touches more distinct categories than
``max_categories``.  All comparisons are strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import DEFAULT_THRESHOLDS, Thresholds


def _lim(v: int | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def click_ratio(clicks: str = "clicks", views: str = "views") -> Column:
    """Clicks divided by max(views, 1), rounded down (integer division)."""
    return F.expr(f"`{clicks}` div greatest(`{views}`, 1)")


def high_event_rate(limit: int | Column, clicks: str = "clicks", views: str = "views") -> Column:
    return (F.col(clicks) + F.col(views)) > _lim(limit)


def high_click_ratio(limit: int | Column, clicks: str = "clicks", views: str = "views") -> Column:
    return click_ratio(clicks, views) > _lim(limit)


def many_categories(limit: int | Column, n_categories: str = "n_categories") -> Column:
    return F.col(n_categories) > _lim(limit)


def with_rule_flags(
    df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n_categories: str = "n_categories",
) -> DataFrame:
    """Adds r1 (event rate), r2 (click ratio) and r3 (category spread)."""
    return df.withColumns(
        {
            "r1": high_event_rate(thresholds.max_events),
            "r2": high_click_ratio(thresholds.max_click_ratio),
            "r3": many_categories(thresholds.max_categories, n_categories),
        }
    )


def is_bot(thresholds: Thresholds = DEFAULT_THRESHOLDS, n_categories: str = "n_categories") -> Column:
    return (
        high_event_rate(thresholds.max_events)
        | high_click_ratio(thresholds.max_click_ratio)
        | many_categories(thresholds.max_categories, n_categories)
    )


def flag_bots(
    df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n_categories: str = "n_categories",
) -> DataFrame:
    """Keeps the aggregates that break at least one rule, with one flag per rule."""
    return with_rule_flags(df, thresholds, n_categories).where(F.col("r1") | F.col("r2") | F.col("r3"))
