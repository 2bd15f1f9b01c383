"""Checks of the tick feed: closes that changed later, misprints, and stocks that leave their cluster.

All of them judge the feed after cleaning (see :mod:`canopia.sources.ticks`), so
letter case and padding of symbols, resent messages and row order do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.vectors import array_of, l1, vector_mean_columns
from canopia.operators.kmeans import Model, assign
from canopia.operators.medians import group_medians
from canopia.plans.clustering import cluster_points
from canopia.plans.model_reports import stored_model
from canopia.session import job_dir
from canopia.sources.store import publish
from canopia.sources.ticks import (
    complete_closes,
    daily_closes,
    normalise_symbol,
    price_ticks,
    trading_days,
    valid_trades,
    with_scaled,
)
from canopia.sources.vector_text import with_rank

#: A trade this many times above or below its stock's median price is a spike.
SPIKE_FACTOR = 10
#: A stock leaves its cluster when it moves this many times farther from it than is typical.
BREAK_FACTOR = 5
FIT_DAYS = 20
HOLDOUT_RADIUS = 800.0


def restated_closes(ticks: DataFrame) -> DataFrame:
    """Closes that differ between the messages received by the end of their day and all messages.

    ``first_close`` or ``final_close`` is null where only the other exists.
    Both are computed side by side, from one shuffle of the feed by trade and
    one of the trades by day.
    """
    received = F.struct("received_at", "tick_id")
    in_time = F.col("received_at") < F.date_add(F.to_date("trade_ts"), 1)
    message = F.struct("price", "received_at", "tick_id")
    current = normalise_symbol(ticks).groupBy("symbol", "trade_ts").agg(
        F.max_by(message, F.when(in_time, received)).alias("first"), F.max_by(message, received).alias("final")
    )

    def closing(side: str) -> F.Column:
        place = F.struct("trade_ts", f"{side}.tick_id")
        return F.max_by(side, F.when(F.col(f"{side}.price") > 0, place)).alias(side)

    days = current.groupBy("symbol", F.to_date("trade_ts").alias("trade_date")).agg(closing("first"), closing("final"))
    return days.where(~F.col("first.price").eqNullSafe(F.col("final.price"))).select(
        "symbol",
        "trade_date",
        F.col("first.price").alias("first_close"),
        F.col("final.price").alias("final_close"),
        F.col("final.received_at").alias("close_received_at"),
    )


def close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes that late messages or corrections changed after their day had ended."""
    return restated_closes(price_ticks(spark, folder))


def price_spikes(spark: SparkSession, folder: str, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Valid trades priced far off their stock's median price, and whether they set a daily close."""
    valid = valid_trades(price_ticks(spark, folder)).select("tick_id", "symbol", "trade_ts", "trade_date", "price")
    valid = spark.read.parquet(publish(valid, job_dir(spark, "price_spikes")))
    usual = group_medians(valid, ["symbol"], "price").withColumnRenamed("median", "median_price")
    far = (F.col("price") > factor * F.col("median_price")) | (F.col("price") * factor < F.col("median_price"))
    last = valid.groupBy("symbol", "trade_date").agg(F.max_by("tick_id", F.struct("trade_ts", "tick_id")).alias("tick_id"))
    return (
        valid.join(usual, "symbol")
        .where(far)
        .join(last.select("tick_id", F.lit(True).alias("last")), "tick_id", "left")
        .select("tick_id", "symbol", "trade_ts", "price", "median_price", F.coalesce("last", F.lit(False)).alias("sets_close"))
    )


def moves_off_cluster(closes: DataFrame, model: Model, factor: float = BREAK_FACTOR) -> DataFrame:
    """Days on which a stock's move was far from the median move of its cluster.

    ``closes`` are daily closes; stocks without one on every trading day take no part.
    """
    spark = closes.sparkSession
    days = trading_days()
    stocks = assign(with_scaled(complete_closes(closes, days), F.col("closes"), "features"), model, keep_features=False)
    moves = F.zip_with(F.slice("closes", 2, len(days) - 1), F.slice("closes", 1, len(days) - 1), lambda now, before: now / before - 1)
    dated = F.arrays_zip(F.array(*map(F.lit, days[1:])).alias("trade_date"), moves.alias("move"))
    moves = stocks.select("symbol", "centroid_id", F.inline(dated).alias("trade_date", "move"))
    moves = spark.read.parquet(publish(moves, job_dir(spark, "cluster_moves")))
    group = ["centroid_id", "trade_date"]
    # medians have one row per centroid and day, so every task can hold them
    middle = group_medians(moves, group, "move").withColumnRenamed("median", "cluster_move")
    off = moves.join(F.broadcast(middle), group).withColumn("off", F.abs(F.col("move") - F.col("cluster_move")))
    typical = group_medians(off, group, "off").withColumnRenamed("median", "typical")
    return off.join(F.broadcast(typical), group).where(F.col("off") > factor * F.col("typical")).select(
        "symbol", "trade_date", "centroid_id", "move", "cluster_move", "typical"
    )


def peer_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a stock moved unlike the other stocks of its cluster in the stored model."""
    return moves_off_cluster(daily_closes(price_ticks(spark, folder)), stored_model(spark, folder))


def cluster_holdout_test(spark: SparkSession, folder: str, fit_days: int = FIT_DAYS, radius: float = HOLDOUT_RADIUS) -> DataFrame:
    """Cluster stocks on the first trading days and measure on the others how closely each cluster keeps together.

    Compare ``test_spread``, the mean distance to the cluster's own mean series,
    with ``market_spread``, that to the mean series of all stocks.
    """
    rest = len(trading_days()) - fit_days
    stocks = complete_closes(daily_closes(price_ticks(spark, folder)))
    stocks = with_scaled(stocks, F.slice("closes", 1, fit_days), "features")
    stocks = with_scaled(stocks, F.slice("closes", fit_days + 1, rest), "test").drop("closes")
    base = job_dir(spark, "cluster_holdout_test")
    points = with_rank(stocks, ["symbol"], "point_id").withColumnRenamed("symbol", "name")
    points = spark.read.parquet(publish(points, f"{base}/series"))
    run = cluster_points(points, radius=radius, dim=fit_days, model_root=f"{base}/model")
    tested = spark.read.parquet(publish(run.labelled.select("name", F.col("cluster").cast("int"), "test"), f"{base}/labelled"))
    mean = vector_mean_columns("test", rest)
    own = tested.groupBy("cluster").agg(*mean).select("cluster", array_of("_m", rest).alias("own"))
    market = tested.agg(*mean).select(array_of("_m", rest).alias("market"))
    # one mean per cluster and one for the market
    measured = tested.join(F.broadcast(own), "cluster").join(F.broadcast(market))
    return measured.groupBy("cluster").agg(
        F.count("*").alias("stocks"),
        F.avg(l1("test", "own", rest)).alias("test_spread"),
        F.avg(l1("test", "market", rest)).alias("market_spread"),
    )
