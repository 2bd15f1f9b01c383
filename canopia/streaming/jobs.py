"""Structured Streaming jobs over arriving vectors, lines and ticks.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint below the session's work folder and stops when the available input
is processed (``availableNow``); running it again resumes from the checkpoint
and processes only new files. The returned DataFrame reads the job's output.

Sinks are exactly once. Append-only results use Spark's file sink, whose
commit log makes replays invisible. Results that change as data arrives are
written from ``foreachBatch`` as rows tagged with the micro-batch id; a batch
that is replayed after a failure writes identical rows under the same id, and
readers drop such repeats, so no row counts twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopia.functions.vectors import CenterSet, finite_vector
from canopia.operators.kmeans import Model, assign
from canopia.plans.model_reports import stored_model
from canopia.session import collect_bounded, job_dir
from canopia.sources.tables import DIM, read_table
from canopia.sources.ticks import closes_from_trades, normalise_symbol, series_from_closes
from canopia.sources.vector_text import distinct_lines, parse_lines

LATE_SECONDS = 3600.0
ACCEPT_SECONDS = 24 * 3600.0
ALERT_DISTANCE = 600.0


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` read as a file stream.

    The stream takes ``<name>.parquet``, a file or a folder of part files, and
    everything named ``<name>-<anything>.parquet`` that lands there later.
    All files that wait form one batch, so that a backlog costs as much as one
    pass over it; ``files_per_batch`` splits it where results depend on steps.
    """
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def stream_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Per-input location of a job's checkpoint and output, so a restart on
    the same input resumes and another input starts afresh."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"streams/{job}/{key}")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(df: DataFrame, base: str, name: str) -> str:
    """Exactly-once append of a stream to the Parquet table ``base/name``."""
    path = f"{base}/{name}"
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )
    run_to_end(q)
    return path


def each_batch(df: DataFrame, base: str, name: str, fn) -> None:
    q = (
        df.writeStream.foreachBatch(fn)
        .option("checkpointLocation", f"{base}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch_id per key (replayed batches repeat rows)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


# ------------------------------------------------------------------ vectors


def _valid_vectors(stream: DataFrame) -> DataFrame:
    return stream.filter(finite_vector("features", DIM))


def stream_label_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Label arriving vectors against the fixed stored model; invalid ones are
    set aside in their own table."""
    model = stored_model(spark, folder)
    base = stream_dir(spark, "stream_label_vectors", folder)
    s = stream_table(spark, folder, "stock_vectors")
    labelled = assign(_valid_vectors(s).select("point_id", "name", "features"), model).select(
        "point_id", "name", "canopy_id", "centroid_id", "distance"
    )
    out = append_files(labelled, base, "labelled")
    append_files(s.filter(~finite_vector("features", DIM)), base, "rejected")
    return spark.read.parquet(out)


def stream_outlier_alerts(spark: SparkSession, folder: str, threshold: float = ALERT_DISTANCE) -> DataFrame:
    """One alert per arriving valid vector farther than ``threshold`` from its
    in-canopy centroid."""
    model = stored_model(spark, folder)
    base = stream_dir(spark, "stream_outlier_alerts", folder)
    s = _valid_vectors(stream_table(spark, folder, "stock_vectors")).select("point_id", "name", "features")
    alerts = assign(s, model).filter(F.col("distance") > F.lit(threshold)).select(
        "point_id", "name", "centroid_id", "distance"
    )
    return spark.read.parquet(append_files(alerts, base, "alerts"))


def stream_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running number of arriving valid vectors per stored centroid."""
    model = stored_model(spark, folder)
    base = stream_dir(spark, "stream_cluster_counts", folder)
    s = _valid_vectors(stream_table(spark, folder, "stock_vectors")).select("point_id", "features")
    assigned = assign(s, model).select("centroid_id", "canopy_id")
    path = f"{base}/partials"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("centroid_id", "canopy_id").agg(F.count(F.lit(1)).alias("points")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).write.mode("append").parquet(path)

    each_batch(assigned, base, "partials", write)
    parts = read_or_empty(spark, path, "centroid_id int, canopy_id int, points long, batch_id long")
    return (
        parts.dropDuplicates(["batch_id", "centroid_id"])
        .groupBy("centroid_id", "canopy_id")
        .agg(F.sum("points").cast("long").alias("points"))
    )


def stream_model_update(spark: SparkSession, folder: str) -> DataFrame:
    """Online update of the stored centroids as vectors arrive.

    Each micro-batch assigns its points to the current centroids (within
    their canopy) and moves each centroid to the running mean of everything
    it has absorbed, starting from the stored centroid weighted by its stored
    size. The centroid table written per batch is the state: a restart reads
    the latest one, and a replayed batch that is already stored is skipped.
    """
    start = stored_model(spark, folder)
    base = stream_dir(spark, "stream_model_update", folder)
    path = f"{base}/centroids"
    schema = "batch_id long, centroid_id int, canopy_id int, centroid array<double>, size long"
    s = _valid_vectors(stream_table(spark, folder, "stock_vectors", files_per_batch=1)).select("point_id", "features")

    def current(sp: SparkSession) -> tuple[Model, int]:
        table = read_or_empty(sp, path, schema)
        top = table.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        if top is None:
            return start, -1
        last = int(top)
        latest = collect_bounded(table.filter(F.col("batch_id") == last), len(start.centroids), "centroid table")
        cen = CenterSet.from_rows([(r["centroid_id"], r["centroid"], r["canopy_id"]) for r in latest], group=True)
        return Model(start.canopies, cen, {r["centroid_id"]: r["size"] for r in latest}), last

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        model, last = current(sp)
        if batch_id <= last:
            return
        assigned = assign(batch, model)
        sums = assigned.groupBy("centroid_id").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.get("features", i)).alias(f"s{i}") for i in range(DIM)]
        ).collect()
        got = {r["centroid_id"]: r for r in sums}
        rows = []
        for cid, grp, vec in zip(model.centroids.ids, model.centroids.group, model.centroids.vectors):
            w = int(model.sizes.get(cid, 0))
            r = got.get(cid)
            if r is None:
                rows.append((batch_id, cid, grp, list(vec), w))
                continue
            n = int(r["n"])
            new = [(v * w + float(r[f"s{i}"])) / (w + n) for i, v in enumerate(vec)]
            rows.append((batch_id, cid, grp, new, w + n))
        sp.createDataFrame(rows, schema).write.mode("append").parquet(path)

    each_batch(s, base, "centroids", write)
    table = read_or_empty(spark, path, schema)
    return latest_per_key(table.dropDuplicates(["batch_id", "centroid_id"]), ["centroid_id"]).select(
        "centroid_id", "canopy_id", "centroid", "size", F.col("batch_id").alias("updated_in_batch")
    )


# ------------------------------------------------------------------- lines


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse arriving lines into points; repeated (file, line_no) rows count
    once across the whole stream; invalid lines go to a quarantine.

    Lines of earlier batches are known from these two tables, so no state is
    held in memory between batches.
    """
    base = stream_dir(spark, "stream_ingest_lines", folder)
    s = stream_table(spark, folder, "vector_lines")
    points_path = f"{base}/points"
    bad_path = f"{base}/quarantine"
    key = "file string, line_no long, batch_id long"

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        known = [read_or_empty(sp, path, key).select("file", "line_no", "batch_id") for path in (points_path, bad_path)]
        known = known[0].union(known[1]).where(F.col("batch_id") < batch_id).alias("known")
        same = F.expr("known.file <=> new.file and known.line_no <=> new.line_no")
        fresh = distinct_lines(batch).alias("new").join(known, same, "left_anti")
        parsed = parse_lines(fresh, DIM).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            parsed.filter(F.col("reason").isNull()).select("file", "line_no", "name", "features", "batch_id").write.mode(
                "append"
            ).parquet(points_path)
            parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason", "batch_id").write.mode(
                "append"
            ).parquet(bad_path)
        finally:
            parsed.unpersist()

    each_batch(s, base, "lines", write)
    pts = read_or_empty(spark, points_path, "file string, line_no long, name string, features array<double>, batch_id long")
    return pts.dropDuplicates(["file", "line_no"]).select("file", "line_no", "name", "features")


# ------------------------------------------------------------------- ticks


def _delay() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("trade_ts"), F.col("received_at")) / F.lit(1e6)


def _store_new(batch: DataFrame, batch_id: int, path: str, time: str = "received_at") -> DataFrame:
    """Store the messages of a batch that no earlier batch held, and return them.

    Messages are stored by the date of ``time``. A resent message repeats its
    times, so only the stored dates that the batch touches are read. However
    late it comes, no message is lost.
    """
    spark = batch.sparkSession
    date = time.replace("_at", "_date").replace("_ts", "_date")
    # all copies of a message meet first, so that each row is sorted once
    fresh = batch.repartition("tick_id").dropDuplicates(["tick_id"]).withColumn(date, F.to_date(time))
    stored = read_or_empty(spark, path, f"tick_id long, {date} date, batch_id long")
    replayed = not stored.where(F.col("batch_id") == batch_id).isEmpty()
    known = stored.where(F.col("batch_id") < batch_id)
    if not known.isEmpty():
        dates = batch.select(F.to_date(time).alias(date)).distinct()
        fresh = fresh.join(known.join(F.broadcast(dates), date).select("tick_id"), "tick_id", "left_anti")
    fresh = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
    fresh.write.mode("append").partitionBy(date).parquet(path)
    stored = read_or_empty(spark, path, fresh.schema.toDDL()).where(F.col("batch_id") == batch_id)
    return (stored.dropDuplicates(["tick_id"]) if replayed else stored).select(*batch.columns)


def stream_dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each tick message on once: resends (same tick_id) are dropped."""
    base = stream_dir(spark, "stream_dedupe_ticks", folder)
    s = stream_table(spark, folder, "price_ticks")
    path = f"{base}/messages"
    each_batch(s, base, "messages", lambda batch, batch_id: _store_new(batch, batch_id, path))
    return read_or_empty(spark, path, s.schema.toDDL()).dropDuplicates(["tick_id"]).select(*s.columns)


def stream_late_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade date: distinct messages, those over an hour late and the
    worst delay. Each batch appends partial counts of its new messages, which
    the reader sums."""
    base = stream_dir(spark, "stream_late_tick_counts", folder)
    s = stream_table(spark, folder, "price_ticks").select("tick_id", "trade_ts", "received_at")
    path = f"{base}/partials"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _store_new(batch, batch_id, f"{base}/messages")
        fresh.select(F.to_date("trade_ts").alias("trade_date"), _delay().alias("delay")).groupBy("trade_date").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay") > F.lit(LATE_SECONDS)).alias("late"),
            F.max("delay").alias("worst"),
        ).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    each_batch(s, base, "partials", write)
    parts = read_or_empty(spark, path, "trade_date date, messages long, late long, worst double, batch_id long")
    return parts.dropDuplicates(["batch_id", "trade_date"]).groupBy("trade_date").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("late").cast("long").alias("late"),
        F.max("worst").alias("worst_delay_seconds"),
    )


def _priced_messages(spark: SparkSession, folder: str) -> DataFrame:
    ticks = normalise_symbol(stream_table(spark, folder, "price_ticks"))
    return ticks.select("tick_id", "symbol", "trade_ts", "price", "volume", "received_at")


DAILY = "symbol string, trade_date date, close double, trades long, volume long, batch_id long"


def _refresh_days(batch: DataFrame, batch_id: int, base: str) -> DataFrame:
    """Store the batch's messages and the new closes of the days that they touch.

    Returns the ``(symbol, trade_date)`` pairs touched. Messages are stored by
    trade date, so only those of the touched dates are read again; everything
    else is known from the closes, one row per stock and day.
    """
    spark = batch.sparkSession
    path, number = f"{base}/messages", F.lit(batch_id).cast("long")
    fresh = _store_new(batch, batch_id, path, "trade_ts").withColumn("trade_date", F.to_date("trade_ts"))
    in_time = _delay() <= F.lit(ACCEPT_SECONDS)
    late = fresh.agg(F.count_if(~in_time).alias("dropped")).withColumn("batch_id", number)
    late.write.mode("append").parquet(f"{base}/too_late")
    touched = fresh.where(in_time).select("symbol", "trade_date").distinct()
    stored = read_or_empty(spark, path, f"{batch.schema.toDDL()}, batch_id long, trade_date date").where(in_time)
    if not stored.where(F.col("batch_id") < batch_id).isEmpty():
        dates = F.broadcast(touched.select("trade_date").distinct())  # days are few, and prune the folders read
        stored = stored.join(dates, "trade_date", "left_semi").join(touched, ["symbol", "trade_date"], "left_semi")
    newest = F.max_by(F.struct("tick_id", "price", "volume"), F.struct("received_at", "tick_id"))
    current = stored.repartition("symbol", "trade_ts").groupBy("symbol", "trade_ts").agg(newest.alias("newest"))
    daily = closes_from_trades(current.select("symbol", "trade_ts", "newest.*")).drop("high", "low")
    # a touched day without a valid trade replaces its earlier close by a row of 0 trades
    daily = touched.join(daily, ["symbol", "trade_date"], "left").withColumn("trades", F.coalesce("trades", F.lit(0).cast("long")))
    daily.withColumn("batch_id", number).write.mode("append").parquet(f"{base}/daily")
    return touched


def _current_closes(spark: SparkSession, base: str, symbols: DataFrame | None = None) -> DataFrame:
    """The newest close per stock and day, of all stocks or of the given ones."""
    table = read_or_empty(spark, f"{base}/daily", DAILY)
    if symbols is not None:
        table = table.join(symbols, "symbol", "left_semi")
    latest = latest_per_key(table, ["symbol", "trade_date"]).where("trades > 0")
    return latest.select("symbol", "trade_date", "close", "trades", "volume")


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes per stock maintained from the live feed. Messages more
    than a day late are dropped and counted; later corrections within the
    bound replace earlier prices of the days they touch."""
    base = stream_dir(spark, "stream_daily_close/by_trade_date", folder)
    each_batch(_priced_messages(spark, folder), base, "daily", lambda batch, batch_id: _refresh_days(batch, batch_id, base))
    return _current_closes(spark, base)


def stream_series_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each stock's 30-day series current from the live feed and relabel
    the stocks whose series changed with the stored model."""
    model = stored_model(spark, folder)
    base = stream_dir(spark, "stream_series_refresh/by_trade_date", folder)
    path = f"{base}/labels"

    def write(batch: DataFrame, batch_id: int) -> None:
        symbols = _refresh_days(batch, batch_id, base).select("symbol").distinct()
        series = series_from_closes(_current_closes(batch.sparkSession, base, symbols))
        labelled = assign(series, model).select("symbol", "features", "canopy_id", "centroid_id", "distance")
        # a stock whose series is no longer complete loses its label
        labelled = symbols.join(labelled, "symbol", "left")
        labelled.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    each_batch(_priced_messages(spark, folder), base, "labels", write)
    table = read_or_empty(
        spark,
        path,
        "symbol string, features array<double>, canopy_id int, centroid_id int, distance double, batch_id long",
    )
    return latest_per_key(table, ["symbol"]).where("centroid_id is not null").drop("batch_id")
