"""Cleaning the raw tick feed into current trades, daily closes and series.

Rules applied everywhere:

- symbols are trimmed of spaces and upper-cased before any use;
- rows equal in tick_id are one message (resends repeat a row exactly);
- for each (symbol, trade_ts) the message received last wins (ties: highest
  tick_id); the others are superseded (corrections replace earlier prices);
- a valid trade is a winning message with a price above 0.

The trade-level step shuffles the feed once, hashed on (symbol, trade_ts):
the hot symbol spreads over its many trade times, and both the per-message
and the per-trade aggregates then run in the same partitions. Daily and
per-symbol aggregates that follow are partial aggregates over that result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.sources.tables import read_table

FIRST_DAY = dt.date(2026, 2, 2)
LAST_DAY = dt.date(2026, 3, 13)
MESSAGE_COLS = ["tick_id", "exchange", "price", "volume", "received_at", "feed"]


def price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_ticks")


def trading_days(first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> list[dt.date]:
    """Weekdays from ``first`` to ``last`` inclusive."""
    days = []
    d = first
    while d <= last:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def normalise_symbol(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("symbol", F.upper(F.trim(F.col("symbol"))))


def trades(ticks: DataFrame) -> DataFrame:
    """One row per (symbol, trade_ts): the winning message's fields, the
    number of distinct messages, and the first-received message's price.

    Columns: symbol, trade_ts, tick_id, exchange, price, volume, received_at,
    feed, messages, first_price.
    """
    msgs = normalise_symbol(ticks).select("symbol", "trade_ts", *MESSAGE_COLS)
    local = msgs.repartition("symbol", "trade_ts")
    per_msg = local.groupBy("symbol", "trade_ts", "tick_id").agg(
        F.max(F.struct(*[c for c in MESSAGE_COLS if c != "tick_id"])).alias("m")
    )
    order = F.struct(F.col("m.received_at"), F.col("tick_id"))
    msg = F.struct("tick_id", "m.*")
    per_trade = per_msg.groupBy("symbol", "trade_ts").agg(
        F.max_by(msg, order).alias("w"),
        F.min_by(F.col("m.price"), order).alias("first_price"),
        F.count(F.lit(1)).alias("messages"),
    )
    return per_trade.select("symbol", "trade_ts", "w.*", F.col("messages").cast("long"), "first_price")


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Winning messages with a usable price (> 0), with their trade date."""
    return usable(trades(ticks))


def usable(current: DataFrame) -> DataFrame:
    """Rows of :func:`trades` with a price above 0, with their trade date."""
    return current.filter(F.col("price") > 0).withColumn("trade_date", F.to_date("trade_ts"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Per (symbol, trade_date): close (latest valid trade, ties highest
    tick_id), high, low, trades and volume (0 when all volumes are null)."""
    return closes_from_trades(trades(ticks))


def closes_from_trades(current: DataFrame) -> DataFrame:
    v = usable(current)
    return v.groupBy("symbol", "trade_date").agg(
        F.max_by("price", F.struct("trade_ts", "tick_id")).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
    )


def day_columns(closes: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per symbol, the close of each trading day as column ``d<i>`` (null
    when the day has no valid trade): a pivot over the given days, one
    partial aggregate per symbol."""
    wide = closes.groupBy("symbol").pivot("trade_date", list(days)).agg(F.first("close"))
    return wide.select("symbol", *[F.col(f"`{d.isoformat()}`").alias(f"d{i}") for i, d in enumerate(days)])


def series_vectors(ticks: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """(symbol, features): 30 closes rescaled to 0..100 by the symbol's least
    and greatest close, for symbols with a close on every trading day."""
    return series_from_trades(trades(ticks), days)


def series_from_trades(current: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    return series_from_closes(closes_from_trades(current), days)


def complete_closes(closes: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """(symbol, closes): closes in day order of the symbols that have one on every trading day.

    A symbol gathers at most one close per trading day.
    """
    days = days or trading_days()
    daily = closes.where(F.col("trade_date").isin(days)).groupBy("symbol")
    daily = daily.agg(F.array_sort(F.collect_list(F.struct("trade_date", "close"))).alias("closes"))
    return daily.where(F.size("closes") == len(days)).select("symbol", F.col("closes.close").alias("closes"))


def with_scaled(table: DataFrame, closes: F.Column, out: str) -> DataFrame:
    """Add ``out``: closes on a scale from 0 (the least of them) to 100 (the greatest); all 0 if they are equal."""
    table = table.withColumn("_closes", closes)
    table = table.withColumns({"_low": F.array_min("_closes"), "_high": F.array_max("_closes")})
    low, high = F.col("_low"), F.col("_high")
    scaled = F.transform("_closes", lambda c: F.when(high == low, F.lit(0.0)).otherwise(F.lit(100.0) * (c - low) / (high - low)))
    return table.withColumn(out, scaled).drop("_closes", "_low", "_high")


def series_from_closes(closes: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """:func:`series_vectors` from daily closes."""
    return with_scaled(complete_closes(closes, days), F.col("closes"), "features").drop("closes")
