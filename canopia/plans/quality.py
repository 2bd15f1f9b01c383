"""Input quality of the point table: validation reasons, copies, shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.vectors import INF
from canopia.session import job_dir
from canopia.sources.store import publish
from canopia.sources.tables import DIM, read_points, stock_vectors


def vector_reason(features: str = "features", dim: int = DIM) -> F.Column:
    """The first validation rule a row fails, or 'valid'."""
    f = F.col(features)
    has_null = F.exists(f, lambda x: x.isNull())
    not_finite = F.exists(f, lambda x: ~(F.abs(x) < F.lit(INF)))
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) == 0, F.lit("empty"))
        .when(F.size(f) != dim, F.lit("wrong_length"))
        .when(has_null, F.lit("null_value"))
        .when(not_finite, F.lit("not_finite"))
        .otherwise(F.lit("valid"))
    )


def vector_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and null names per validation reason; invalid rows are written
    to a quarantine table with their reason."""
    rows = stock_vectors(spark, folder).withColumn("reason", vector_reason())
    publish(rows.filter(F.col("reason") != "valid"), job_dir(spark, "vector_quality_report/quarantine"))
    return rows.groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("name").isNull()).cast("long").alias("null_names"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of valid points repeating one name and one vector."""
    pts = read_points(spark, folder)
    return (
        pts.groupBy("name", "features")
        .agg(F.min("point_id").alias("first_id"), F.count(F.lit(1)).cast("long").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_id", "name", "copies", "features")
    )


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by valid points with two or more different vectors.

    Distinct vectors are counted by first collapsing (name, features) pairs,
    so a frequent name is spread over its distinct vectors, never gathered in
    one task as a list.
    """
    pts = read_points(spark, folder).filter(F.col("name").isNotNull())
    pairs = pts.groupBy("name", "features").agg(
        F.count(F.lit(1)).alias("n"), F.min("point_id").alias("lo"), F.max("point_id").alias("hi")
    )
    per = pairs.groupBy("name").agg(
        F.sum("n").cast("long").alias("points"),
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.min("lo").alias("first_id"),
        F.max("hi").alias("last_id"),
    )
    return per.filter(F.col("variants") >= 2)
