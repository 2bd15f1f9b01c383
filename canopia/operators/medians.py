"""Exact medians of groups of any size.

Spark's own exact median keeps all different values of a group in the memory of
one task. Here the counted values are sorted across the cluster, so that a large
group lies in many partitions. The partition that holds a group's middle follows
from the row counts, and only its rows are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopia.session import work_dir


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``*keys, median`` of the non-null values; of an even count, the mean of the middle two.

    Groups without a value have no row. Null keys form a group like any other.
    """
    work_dir(rows.sparkSession)
    rows = rows.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("group"), F.col(value).alias("value"))
    counted = rows.groupBy("group", "value").agg(F.count("*").alias("n"))
    # both reads below must see the same partitions, whose bounds Spark samples
    counted = counted.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy("group")
    parts = counted.groupBy("group", "part").agg(F.sum("n").alias("held"))
    parts = parts.withColumn("upto", F.sum("held").over(group.orderBy("part"))).withColumn("size", F.sum("held").over(group))
    low, high = F.expr("(size + 1) div 2"), F.expr("size div 2 + 1")
    before = F.col("upto") - F.col("held")
    middle = parts.where((F.col("upto") >= low) & (before < high)).select("group", "part", "size", before.alias("before"))
    inside = F.sum("n").over(Window.partitionBy("group", "part").orderBy("value"))
    ranked = counted.join(middle, ["group", "part"]).withColumn("upto", F.col("before") + inside)
    found = ranked.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    return found.groupBy("group").agg(((F.min("value") + F.max("value")) / 2).alias("median")).select("group.*", "median")
