"""Jobs over exported series text: ingest, quarantine, audit, label, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.text import format_line
from canopia.operators.kmeans import assign, label, model_from_tables
from canopia.plans.clustering import cluster_points
from canopia.plans.model_jobs import load_model, validate_model
from canopia.plans.model_reports import labelled_points, stored_model
from canopia.session import job_dir
from canopia.sources.store import publish
from canopia.sources.tables import latest_iteration, read_points
from canopia.sources.vector_text import distinct_lines, ingest, parse_lines, rejected_lines, vector_lines


def ingest_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines into points with stable ids; invalid lines are written to
    a quarantine table and the points to a points table."""
    parsed = ingest(vector_lines(spark, folder))
    base = job_dir(spark, "ingest_vector_lines")
    stored = publish(parsed, f"{base}/parsed")
    table = spark.read.parquet(stored)
    publish(rejected_lines(table), f"{base}/quarantine")
    points = publish(
        table.filter(F.col("reason").isNull()).select("point_id", "file", "line_no", "name", "features"),
        f"{base}/points",
    )
    return spark.read.parquet(points)


def reject_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot become a point, with the first reason."""
    return rejected_lines(parse_lines(distinct_lines(vector_lines(spark, folder))))


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: raw rows, distinct lines, reloads, valid and invalid lines,
    the last line number and valid lines whose text recurs in the file."""
    raw = vector_lines(spark, folder)
    rows = raw.groupBy("file").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    parsed = parse_lines(distinct_lines(raw)).select("file", "line_no", "line", "reason")
    per = parsed.groupBy("file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("valid"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("invalid"),
        F.max("line_no").cast("long").alias("longest"),
    )
    # Texts are counted per (file, text) with partial aggregation, so a text
    # repeated on many lines (such as blank lines) never gathers in one task.
    texts = parsed.groupBy("file", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("reason").isNull()).alias("_valid")
    )
    copied = texts.filter(F.col("_n") > 1).groupBy("file").agg(F.sum("_valid").cast("long").alias("copied_text"))
    per = per.join(copied, "file", "left").withColumn("copied_text", F.coalesce("copied_text", F.lit(0)).cast("long"))
    return rows.join(per, "file").select(
        "file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("reloaded"),
        "valid", "invalid", "longest", "copied_text",
    )


def label_lines_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Label each valid line with the stored model, without refitting."""
    parsed = parse_lines(distinct_lines(vector_lines(spark, folder))).filter(F.col("reason").isNull())
    return assign(parsed, stored_model(spark, folder)).select(
        "file", "line_no", "name", "canopy_id", "centroid_id", "distance"
    )


def cluster_vector_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on exported text: parse and validate, quarantine bad
    lines, cluster, and write one labelled text line per point to a new
    output version."""
    base = job_dir(spark, "cluster_vector_files")
    parsed_path = publish(ingest(vector_lines(spark, folder)), f"{base}/parsed")
    parsed = spark.read.parquet(parsed_path)
    publish(rejected_lines(parsed), f"{base}/quarantine")
    points = parsed.filter(F.col("reason").isNull()).select("point_id", "name", "features")
    run = cluster_points(points, model_root=f"{base}/model")
    out = run.labelled.select(
        "point_id", "name", F.col("cluster").cast("int"), format_line("name", "features", "cluster").alias("line")
    )
    table = publish(out, f"{base}/labelled")
    result = spark.read.parquet(table)
    publish(result.select("line"), f"{base}/text", fmt="text")
    return result


def export_assignment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model's labels as text lines ``name [v, ...]<TAB>cluster``,
    written as a new output version."""
    lab = labelled_points(spark, folder)
    lines = lab.select("point_id", format_line("name", "features", "cluster").alias("line"))
    base = job_dir(spark, "export_assignment_lines")
    table = publish(lines, f"{base}/table")
    result = spark.read.parquet(table)
    publish(result.select("line"), f"{base}/text", fmt="text")
    return result


def fit_then_label_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored vectors, store and reload that model, and label newly
    exported lines with it. Broken models fail; bad lines go to a quarantine."""
    base = job_dir(spark, "fit_then_label_new_lines")
    cluster_points(read_points(spark, folder), model_root=f"{base}/model")
    canopies, history = load_model(spark, f"{base}/model")
    validate_model(canopies, history)
    final = latest_iteration(history)
    parsed = spark.read.parquet(publish(ingest(vector_lines(spark, folder)), f"{base}/parsed"))
    publish(rejected_lines(parsed), f"{base}/quarantine")
    points = parsed.filter(F.col("reason").isNull()).select("point_id", "name", "features")
    labelled = label(assign(points, model_from_tables(canopies, final)), final)
    line = format_line("name", "features", "cluster").alias("line")
    columns = ["point_id", "name", "canopy_id", "centroid_id", "distance", F.col("cluster").cast("int"), line]
    result = spark.read.parquet(publish(labelled.select(*columns), f"{base}/labelled"))
    publish(result.select("line"), f"{base}/text", fmt="text")
    return result


def cluster_text_files(
    spark: SparkSession,
    path: str,
    output_root: str,
    k: int = 5,
    radius: float = 1200.0,
    merge_radius: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """The whole job straight from exported text files at ``path``.

    Lines are read with stable (file, line_no), parsed and validated; bad
    lines go to ``<output_root>/quarantine``, the model to
    ``<output_root>/model`` and one ``name [v, ...]<TAB>cluster`` line per
    point to a new version of ``<output_root>/text``. Returns the labelled
    points with their text line.
    """
    from canopia.sources.vector_text import read_text_lines

    parsed_path = publish(ingest(read_text_lines(spark, path)), f"{output_root}/parsed")
    parsed = spark.read.parquet(parsed_path)
    publish(rejected_lines(parsed), f"{output_root}/quarantine")
    points = parsed.filter(F.col("reason").isNull()).select("point_id", "name", "features")
    run = cluster_points(points, k=k, radius=radius, merge_radius=merge_radius, seed=seed, model_root=f"{output_root}/model")
    out = run.labelled.select(
        "point_id", "name", F.col("cluster").cast("int"), format_line("name", "features", "cluster").alias("line")
    )
    table = spark.read.parquet(publish(out, f"{output_root}/labelled"))
    publish(table.select("line"), f"{output_root}/text", fmt="text")
    return table
