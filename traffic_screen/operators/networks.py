"""Bots that spread their traffic over the addresses of one network."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from traffic_screen.config import DEFAULT_THRESHOLDS, SLIDING, Thresholds, WindowSpec
from traffic_screen.functions.rules import high_click_ratio, high_event_rate, is_bot
from traffic_screen.functions.timecols import floor_ts
from traffic_screen.operators.activity import window_activity
from traffic_screen.operators.events import action_indicators

#: Leading bits that the addresses of one customer's network share, by version of the protocol.
NETWORK_BITS = {4: 24, 6: 48}


def placed_address(text: str | None) -> str | None:
    """'network address' in their standard spelling, or None for anything but an address.

    Blanks, tabs and line ends around the address are ignored.  Leading zeros in
    an IPv4 number and IPv6 zones make the text invalid.
    """
    try:
        address = ipaddress.ip_address((text or "").strip(" \t\r\n"))
    except ValueError:
        return None
    if address.version == 6 and address.scope_id is not None:
        return None
    return f"{ipaddress.ip_network((address, NETWORK_BITS[address.version]), strict=False)} {address}"


@F.pandas_udf(T.StringType())
def _placed(texts: pd.Series) -> pd.Series:
    return texts.map(placed_address)


def spread_bots(events: DataFrame, spec: WindowSpec = SLIDING, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Windows in which a network's addresses are a bot together, though none of them is one alone.

    Returns network, window_start, addresses, clicks, views and which rule they
    break: r1 (event rate) or r2 (click ratio).  The category rule counts for
    single addresses only, as ordinary neighbours break it together.

    Events are added up by address, minute and category first, so Python only
    sees one row for each of these.
    """
    minutes = action_indicators(events).groupBy("ip", floor_ts("ts", spec.slide_seconds).alias("ts"), "category_id")
    minutes = minutes.agg(F.sum("is_click").alias("is_click"), F.sum("is_view").alias("is_view"))
    placed = minutes.withColumn("ip", _placed("ip")).where("ip is not null")
    single = window_activity(placed, spec, "count", last_event_ts=False).withColumn("alone", is_bot(thresholds))
    together = single.groupBy(F.substring_index("ip", " ", 1).alias("network"), "window_start").agg(
        F.count("*").alias("addresses"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views"), F.bool_or("alone").alias("alone")
    )
    flags = {"r1": high_event_rate(thresholds.max_events), "r2": high_click_ratio(thresholds.max_click_ratio)}
    return together.where("addresses > 1 and not alone").drop("alone").withColumns(flags).where("r1 or r2")
