"""Readers for the input tables and for the stored model.

Every reader takes the folder that holds the tables; nothing here names a
particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.vectors import finite_vector

DIM = 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stock_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_vectors")


def valid_points(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Points whose features hold exactly ``dim`` finite, non-null values.

    Negative values are valid; names may be null or repeated; copies stay
    separate points. The filter is a plain predicate, so it runs inside the
    scan's codegen stage.
    """
    return points.filter(finite_vector("features", dim))


def read_points(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Valid ``(point_id, name, features)`` rows of ``stock_vectors``."""
    return valid_points(stock_vectors(spark, folder), dim).select("point_id", "name", "features")


def saved_canopies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_canopies")


def saved_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_centroids")


def latest_iteration(history: DataFrame) -> DataFrame:
    """Centroid rows of the highest iteration of a centroid history."""
    last = history.agg(F.max("iteration").alias("_last"))
    return history.join(F.broadcast(last), F.col("iteration") == F.col("_last")).drop("_last")
