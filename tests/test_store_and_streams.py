"""Versioned outputs, idempotent merges and restartable streams."""

from __future__ import annotations

from canopia.plans import model_jobs
from canopia.sources.store import publish, read_latest, versions
from canopia.streaming import jobs as streams
from conftest import table_dirs


def test_publish_replaces_atomically(spark, tmp_path):
    root = str(tmp_path / "table")
    assert versions(spark, root) == []
    publish(spark.range(3), root)
    publish(spark.range(5), root)
    assert len(versions(spark, root)) == 2
    assert read_latest(spark, root).count() == 5


def test_merge_assignments_is_idempotent(spark, data_root, tmp_path):
    folder = table_dirs(data_root)[0]
    from canopia.plans.model_reports import labelled_points

    labels = labelled_points(spark, folder)
    root = str(tmp_path / "assignments")
    first, counts1 = model_jobs.merge_assignments_into(labels, root)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted((r.point_id, r.canopy_id, r.centroid_id, r.cluster) for r in labels.collect())
    assert {r["_action"]: r["count"] for r in counts1.collect()} == {"insert": len(a)}
    files = set(first.inputFiles())
    second, counts2 = model_jobs.merge_assignments_into(labels, root)
    assert sorted(tuple(r) for r in second.collect()) == a and set(second.inputFiles()) == files
    assert {r["_action"]: r["count"] for r in counts2.collect()} == {"unchanged": len(a)}
    fewer = labels.filter("canopy_id <> 1")
    third, counts3 = model_jobs.merge_assignments_into(fewer, root)
    assert third.count() == fewer.count()
    # One changed, one new and one missing id touch the files of at most three buckets.
    before = set(third.inputFiles())
    ids = sorted(r.point_id for r in fewer.collect())
    labels = fewer.where(f"point_id != {ids[0]}").selectExpr(
        "point_id", "canopy_id", "centroid_id", f"if(point_id = {ids[1]}, 99, cluster) as cluster"
    )
    labels = labels.union(spark.createDataFrame([(-5, 1, 1, 1)], "point_id long, canopy_id int, centroid_id int, cluster int"))
    fourth, counts4 = model_jobs.merge_assignments_into(labels, root)
    assert {r["_action"]: r["count"] for r in counts4.collect()} == {"unchanged": len(ids) - 2, "update": 1, "delete": 1, "insert": 1}
    assert sorted(tuple(r) for r in fourth.collect()) == sorted(tuple(r) for r in labels.collect())
    assert 1 <= len(before - set(fourth.inputFiles())) <= 3
    nothing, _ = model_jobs.merge_assignments_into(labels.limit(0), root)
    assert nothing.count() == 0


def test_stream_restart_neither_repeats_nor_loses(spark, data_root):
    folder = table_dirs(data_root)[0]
    first = streams.stream_label_vectors(spark, folder)
    n1 = first.count()
    again = streams.stream_label_vectors(spark, folder)
    assert again.count() == n1
    assert again.select("point_id").distinct().count() == n1
    counts = streams.stream_cluster_counts(spark, folder)
    assert sum(r["points"] for r in counts.collect()) == n1
    assert sum(r["points"] for r in streams.stream_cluster_counts(spark, folder).collect()) == n1


def test_stream_dedupe_passes_each_message_once(spark, data_root):
    folder = table_dirs(data_root)[1]
    out = streams.stream_dedupe_ticks(spark, folder)
    raw = spark.read.parquet(f"{folder}/price_ticks.parquet")
    assert out.count() == raw.select("tick_id").distinct().count()
    assert out.select("tick_id").distinct().count() == out.count()


def test_stream_takes_new_files_once(spark, data_root, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    src = table_dirs(data_root)[0]
    folder = tmp_path / "feed"
    folder.mkdir()
    for t in ["stock_vectors", "saved_canopies", "saved_centroids"]:
        shutil.copy(f"{src}/{t}.parquet", folder / f"{t}.parquet")
    first = {r["centroid_id"]: r["points"] for r in streams.stream_cluster_counts(spark, str(folder)).collect()}
    # A second export arrives, made up for the test: the same vectors under new ids.
    more = spark.read.parquet(f"{src}/stock_vectors.parquet").withColumn("point_id", F.col("point_id") + (1 << 40))
    more.coalesce(1).write.parquet(str(tmp_path / "more"))
    part = next(p for p in (tmp_path / "more").iterdir() if p.name.endswith(".parquet"))
    shutil.copy(part, folder / "stock_vectors-2.parquet")
    second = {r["centroid_id"]: r["points"] for r in streams.stream_cluster_counts(spark, str(folder)).collect()}
    assert second == {k: 2 * v for k, v in first.items()}
    third = {r["centroid_id"]: r["points"] for r in streams.stream_cluster_counts(spark, str(folder)).collect()}
    assert third == second


def test_cluster_text_files_end_to_end(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from canopia.plans.text_jobs import cluster_text_files
    from canopia.sources.store import read_latest

    folder = table_dirs(data_root)[0]
    lines = spark.read.parquet(f"{folder}/vector_lines.parquet").dropDuplicates(["file", "line_no"]).collect()
    src = tmp_path / "exports"
    src.mkdir()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        text = "\n".join(line.replace("\n", " ") for _, line in sorted(rows))
        (src / f"export_{i:02d}.txt").write_text(text + "\n")
    out = str(tmp_path / "out")
    result = cluster_text_files(spark, str(src), out)
    valid = spark.read.parquet(f"{folder}/vector_lines.parquet").dropDuplicates(["file", "line_no"])
    from canopia.sources.vector_text import parse_lines

    n_valid = parse_lines(valid).filter(F.col("reason").isNull()).count()
    assert result.count() == n_valid
    assert read_latest(spark, f"{out}/text", fmt="text").count() == n_valid
    assert result.select("point_id").distinct().count() == n_valid


def test_streams_read_the_whole_of_a_folder_table_in_any_order(spark, data_root, tmp_path):
    """Part files in no time order, as a large table has them: every message counts once."""
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{table_dirs(data_root)[0]}/price_ticks.parquet").where("tick_id % 3 = 0")
    folder = str(tmp_path / "parts")
    raw.repartition(4, F.col("tick_id") % 11, "price").write.parquet(f"{folder}/price_ticks.parquet")
    n = raw.select("tick_id").distinct().count()
    assert streams.stream_dedupe_ticks(spark, folder).count() == n
    assert sum(r["messages"] for r in streams.stream_late_tick_counts(spark, folder).collect()) == n


def test_a_backlog_of_files_is_one_batch(spark, data_root, tmp_path):
    """Waiting files are read in one pass; one batch each would read the stored rows again for every file."""
    folder = table_dirs(data_root)[0]
    for table, key in (("price_ticks", "tick_id"), ("vector_lines", "line_no")):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3, key).write.parquet(f"{tmp_path}/{table}.parquet")
    jobs = {"stream_dedupe_ticks": "messages", "stream_daily_close/by_trade_date": "daily", "stream_ingest_lines": "points"}
    for job, table in jobs.items():
        getattr(streams, job.split("/")[0])(spark, str(tmp_path))
        stored = spark.read.parquet(f"{streams.stream_dir(spark, job, str(tmp_path))}/{table}")
        assert [r["batch_id"] for r in stored.select("batch_id").distinct().collect()] == [0]


def test_lines_that_come_again_later_count_once(spark, tmp_path):
    """Made-up lines: the second file repeats a valid and an invalid line and adds one."""
    good, bad = "name " + " ".join(["1"] * 30), "name x"
    schema = "file string, line_no long, line string"
    spark.createDataFrame([("a", 1, good), ("a", 2, bad)], schema).write.parquet(f"{tmp_path}/vector_lines.parquet")
    assert streams.stream_ingest_lines(spark, str(tmp_path)).count() == 1
    more = [("a", 1, good), ("a", 2, bad), ("a", 3, good)]
    spark.createDataFrame(more, schema).write.parquet(f"{tmp_path}/vector_lines-2.parquet")
    assert sorted(r["line_no"] for r in streams.stream_ingest_lines(spark, str(tmp_path)).collect()) == [1, 3]
    rejected = spark.read.parquet(f"{streams.stream_dir(spark, 'stream_ingest_lines', str(tmp_path))}/quarantine")
    assert [r["line_no"] for r in rejected.collect()] == [2]


def test_correction_can_remove_a_daily_close(spark, tmp_path):
    """Made-up ticks: the second file corrects the only valid trade to an unusable price."""
    schema = "tick_id long, symbol string, exchange string, trade_ts timestamp_ntz, price double, volume long, received_at timestamp_ntz, feed string"

    def put(name, rows):
        columns = "tick_id, symbol, exchange, cast(trade_ts as timestamp_ntz) trade_ts, price, volume, cast(received_at as timestamp_ntz) received_at, feed"
        texts = schema.replace("timestamp_ntz", "string")
        spark.createDataFrame(rows, texts).selectExpr(*columns.split(", ")).coalesce(1).write.parquet(f"{tmp_path}/{name}")

    put("price_ticks.parquet", [(1, "AAA", "X", "2026-02-02 10:00:00", 10.0, 5, "2026-02-02 10:00:01", "live")])
    assert [r["close"] for r in streams.stream_daily_close(spark, str(tmp_path)).collect()] == [10.0]
    put("price_ticks-2.parquet", [(2, "AAA", "X", "2026-02-02 10:00:00", 0.0, 5, "2026-02-02 11:00:00", "correction")])
    assert streams.stream_daily_close(spark, str(tmp_path)).collect() == []


def test_reloaded_model_gives_the_same_clusters(spark, data_root):
    from canopia.operators.kmeans import assign, label, model_from_tables
    from canopia.plans.fit_jobs import cluster_vector_table
    from canopia.plans.text_jobs import fit_then_label_new_lines
    from canopia.session import job_dir
    from canopia.sources.tables import latest_iteration, read_points

    folder = table_dirs(data_root)[0]
    assert fit_then_label_new_lines(spark, folder).filter("centroid_id is null or cluster is null").count() == 0
    canopies, history = model_jobs.load_model(spark, job_dir(spark, "fit_then_label_new_lines/model"))
    final = latest_iteration(history)
    again = label(assign(read_points(spark, folder), model_from_tables(canopies, final)), final)
    first = {r["point_id"]: r["cluster"] for r in cluster_vector_table(spark, folder).collect()}
    assert first == {r["point_id"]: r["cluster"] for r in again.collect()}


def test_line_ends_inside_numbers_are_rejected(spark):
    from canopia.sources.vector_text import parse_lines

    good = "name " + " ".join(["1"] * 30)
    rows = [(good,), *((good + mark,) for mark in "\u0085\u2028\u2029")]
    assert [r["reason"] for r in parse_lines(spark.createDataFrame(rows, "line string")).collect()] == [None] + ["bad_number"] * 3


def test_cluster_drift_equals_a_plain_loop(spark, data_root):
    import math

    from canopia.plans.model_reports import cluster_drift

    folder = table_dirs(data_root)[1]

    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").collect()

    def l1(a, b):
        return sum(abs(x - y) for x, y in zip(a, b))

    canopies, history, latest = read("saved_canopies"), read("saved_centroids"), {}
    last = [r for r in history if r["iteration"] == max(h["iteration"] for h in history)]

    def place(v):
        canopy = min(canopies, key=lambda c: (l1(v, c["center"]), c["canopy_id"]))["canopy_id"]
        own = (c for c in last if c["canopy_id"] == canopy)
        return min(own, key=lambda c: (l1(v, c["centroid"]), c["centroid_id"]))["centroid_id"]

    for r in sorted(read("monthly_series"), key=lambda r: r["series_id"]):
        v = r["features"]
        if r["name"] is not None and v and len(v) == 30 and all(x is not None and math.isfinite(x) for x in v):
            latest[r["name"], r["month"]] = v
    got = {r["name"]: r for r in cluster_drift(spark, folder).collect()}
    assert set(got) == {name for name, _ in latest}
    for name, r in got.items():
        old, new = (latest.get((name, month)) for month in ("2026-02", "2026-03"))
        assert (r["from_centroid"], r["to_centroid"]) == tuple(v and place(v) for v in (old, new))
        assert r["shift"] is None if not (old and new) else abs(r["shift"] - l1(old, new)) < 1e-6


def test_refreshed_series_equal_a_rebuild(spark, data_root, tmp_path):
    """Messages that arrive in two steps, some of them late, give the labels of one run over all that are accepted."""
    from pyspark.sql import functions as F

    from canopia.plans import feed_jobs
    from canopia.sources.tables import read_table

    folder = table_dirs(data_root)[1]
    ticks = read_table(spark, folder, "price_ticks")
    delay = F.timestamp_diff("SECOND", F.col("trade_ts"), F.col("received_at"))
    ticks.where(delay <= streams.ACCEPT_SECONDS).write.parquet(f"{tmp_path}/all/price_ticks.parquet")
    ticks.where("tick_id % 3 > 0").write.parquet(f"{tmp_path}/live/price_ticks.parquet")
    for table in ("saved_canopies", "saved_centroids"):
        for part in ("all", "live"):
            read_table(spark, folder, table).write.parquet(f"{tmp_path}/{part}/{table}.parquet")
    streams.stream_series_refresh(spark, f"{tmp_path}/live")
    ticks.where("tick_id % 3 = 0").write.parquet(f"{tmp_path}/live/price_ticks-2.parquet")
    columns = ["symbol", "canopy_id", "centroid_id", "distance"]
    got = streams.stream_series_refresh(spark, f"{tmp_path}/live").select(*columns).collect()
    want = feed_jobs.label_tick_series_with_saved_model(spark, f"{tmp_path}/all").select(*columns).collect()
    assert want and sorted(map(tuple, got)) == sorted(map(tuple, want))
    read_table(spark, folder, "price_ticks").limit(0).write.parquet(f"{tmp_path}/none/price_ticks.parquet")
    assert streams.stream_dedupe_ticks(spark, f"{tmp_path}/none").count() == 0
