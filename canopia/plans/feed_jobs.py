"""Jobs over the raw tick feed: cleaning, daily closes, series and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopia.operators.kmeans import assign
from canopia.operators.peers import nearest_peers
from canopia.plans.clustering import cluster_points
from canopia.plans.model_reports import stored_model
from canopia.session import job_dir
from canopia.sources.store import publish
from canopia.sources.ticks import (
    daily_closes,
    day_columns,
    normalise_symbol,
    price_ticks,
    series_from_closes,
    series_from_trades,
    series_vectors,
    trades,
    trading_days,
    valid_trades,
)
from canopia.sources.tables import DIM
from canopia.sources.vector_text import with_rank

HOUR_SECONDS = 3600.0


def delay_seconds() -> F.Column:
    """Seconds from trade to receipt, microseconds as a fraction."""
    return F.timestamp_diff("MICROSECOND", F.col("trade_ts"), F.col("received_at")) / F.lit(1e6)


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per trade, with how many other messages it replaced."""
    t = trades(price_ticks(spark, folder))
    return t.select(
        "symbol",
        "trade_ts",
        "tick_id",
        "exchange",
        "price",
        "volume",
        "received_at",
        "feed",
        (F.col("messages") - 1).cast("long").alias("superseded"),
    )


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close, high, low, trades and volume per stock and trading date."""
    return daily_closes(price_ticks(spark, folder))


def build_series_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete stock's 30-day series on a 0..100 scale."""
    return series_vectors(price_ticks(spark, folder))


def bad_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose price is null or not above 0. The filter runs before
    the de-duplication, so only the few bad rows are shuffled."""
    t = price_ticks(spark, folder)
    bad = t.filter(F.col("price").isNull() | (F.col("price") <= 0))
    return bad.dropDuplicates(["tick_id"]).select(
        "tick_id",
        "symbol",
        "trade_ts",
        "price",
        F.when(F.col("price").isNull(), F.lit("null_price")).otherwise(F.lit("non_positive")).alias("reason"),
    )


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived more than an hour after their trade."""
    t = normalise_symbol(price_ticks(spark, folder)).withColumn("delay_seconds", delay_seconds())
    late = t.filter(F.col("delay_seconds") > F.lit(HOUR_SECONDS))
    return late.dropDuplicates(["tick_id"]).select(
        "tick_id", "symbol", "trade_ts", "received_at", "delay_seconds", "feed"
    )


def symbol_activity(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most traded stocks and their share of all valid trades.

    The top list is a bounded ``orderBy().limit()``, which Spark runs as a
    per-partition top-k merged once, however many symbols there are.
    """
    per = valid_trades(price_ticks(spark, folder)).groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    total = per.agg(F.sum("trades").alias("_all"))
    best = per.orderBy(F.col("trades").desc(), F.col("symbol").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("trades").desc(), F.col("symbol").asc()))
    return best.crossJoin(F.broadcast(total)).select(
        rank.cast("int").alias("rank"),
        "symbol",
        F.col("trades").cast("long"),
        (F.col("trades") / F.col("_all")).alias("share"),
    )


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks without a valid close on some trading days."""
    days = trading_days()
    wide = day_columns(daily_closes(price_ticks(spark, folder)), days)
    have = [F.col(f"d{i}").isNotNull() for i in range(len(days))]
    count = sum((h.cast("int") for h in have[1:]), have[0].cast("int"))
    first_missing = F.coalesce(*[F.when(~h, F.lit(d)) for h, d in zip(have, days)])
    return wide.select(
        "symbol", count.cast("int").alias("days_with_close"), first_missing.alias("first_missing")
    ).filter(F.col("days_with_close") < len(days))


def tick_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trades reported under two or more message ids, first and final price."""
    t = trades(price_ticks(spark, folder))
    return t.filter(F.col("messages") >= 2).select(
        "symbol",
        "trade_ts",
        "messages",
        "first_price",
        F.col("price").alias("final_price"),
        F.col("tick_id").alias("final_tick_id"),
    )


def label_tick_series_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Label this month's series with the stored model, without refitting."""
    s = series_vectors(price_ticks(spark, folder))
    return assign(s, stored_model(spark, folder)).select("symbol", "canopy_id", "centroid_id", "distance")


def cluster_tick_series(spark: SparkSession, folder: str) -> DataFrame:
    """End to end from the tick feed: clean, build series, cluster, label.

    Stores the cleaned trades, the series table, the model (canopies and
    centroid history) and the labelled stocks as new versions.
    """
    base = job_dir(spark, "cluster_tick_series")
    t = trades(price_ticks(spark, folder))
    cleaned = publish(t, f"{base}/trades")
    series = series_from_trades(spark.read.parquet(cleaned))
    series_path = publish(with_rank(series, ["symbol"], "point_id"), f"{base}/series")
    points = spark.read.parquet(series_path).select("point_id", F.col("symbol").alias("name"), "features")
    run = cluster_points(points, model_root=f"{base}/model")
    out = publish(
        run.labelled.select(F.col("name").alias("symbol"), F.col("cluster").cast("int")), f"{base}/labelled"
    )
    return spark.read.parquet(out)


def stock_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The five stocks whose 30-day series run closest to each stock's own."""
    return nearest_peers(series_vectors(price_ticks(spark, folder)), DIM)


def cluster_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster of the stored model and trading day: its stocks, their mean
    close relative to the first day (100) and their total volume. The feed is
    cleaned once; the stored daily closes serve both the series and the index."""
    closes = daily_closes(price_ticks(spark, folder)).where(F.col("trade_date").isin(trading_days()))
    closes = spark.read.parquet(publish(closes.select("symbol", "trade_date", "close", "volume"), job_dir(spark, "cluster_price_index")))
    stocks = assign(series_from_closes(closes), stored_model(spark, folder), keep_features=False).select("symbol", "centroid_id")
    first = closes.where(F.col("trade_date") == trading_days()[0]).select("symbol", F.col("close").alias("first"))
    daily = closes.join(stocks.join(first, "symbol"), "symbol")
    return daily.groupBy("centroid_id", "trade_date").agg(
        F.count("*").alias("stocks"), (100 * F.avg(F.col("close") / F.col("first"))).alias("level"), F.sum("volume").alias("volume")
    )
