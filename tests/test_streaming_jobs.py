"""Streaming jobs on hand-made delivered files: lateness, pairing across batches, restarts."""

import datetime as dt
import os
import re
import shutil

from pyspark.sql import functions as F

from trailguard.operators import travel
from trailguard.plans import lake_jobs
from trailguard.schemas import RAW_LINES, TRAIL_RECORDS
from trailguard.sources.lake import append_micro_batch, read_lake
from trailguard.streaming import batches, ingest, sources, stateful


def record(event_id, user, when, country, arrived, file_name, name="ConsoleLogin"):
    # A made-up audit record; only the fields detection reads are filled in.
    return (
        "1.08",
        ("IAMUser", "P1", f"arn:cloud:iam::1:user/{user}", "1", user),
        when,
        "signin.cloud.example",
        name,
        "192.0.2.10",
        country,
        "test-agent",
        None,
        None,
        event_id,
        file_name,
        dt.datetime.fromisoformat(arrived),
    )


# Three delivered files, in arrival order.
DELIVERIES = [
    [
        record("r1", "ana", "2024-05-01T10:00:00Z", "US", "2024-05-01 10:01:00", "f1.json"),
        record("r2", "bo", "2024-05-01T09:50:00Z", "FR", "2024-05-01 10:01:00", "f1.json"),
    ],
    [
        # Pairs with r1 from the previous micro-batch.
        record("r3", "ana", "2024-05-01T10:30:00Z", "DE", "2024-05-01 10:31:00", "f2.json"),
        # More than 60 minutes before the latest event time seen earlier: late.
        record("r4", "bo", "2024-05-01T08:30:00Z", "ES", "2024-05-01 10:32:00", "f2.json"),
    ],
    [
        # A re-delivery of r3 and a new login of bo.
        record("r3", "ana", "2024-05-01T10:30:00Z", "DE", "2024-05-01 10:40:00", "f3.json"),
        record("r5", "bo", "2024-05-01T10:45:00Z", "IT", "2024-05-01 10:46:00", "f3.json"),
    ],
]


def deliver(spark, landing, index):
    """Write one delivered file into ``landing``, modified after the earlier ones."""
    staged = os.path.join(os.path.dirname(landing), "staged", f"part{index}")
    spark.createDataFrame(DELIVERIES[index], TRAIL_RECORDS).coalesce(1).write.parquet(staged)
    (name,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, f"part{index}.parquet")
    shutil.copyfile(os.path.join(staged, name), target)
    stamp = 1_700_000_000 + index
    os.utime(target, (stamp, stamp))


def run(job, spark, landing, checkpoint):
    stream = sources.record_stream(spark, landing, files_per_trigger=1)
    job.start(stream, checkpoint).awaitTermination()


def test_travel_stream_pairs_across_batches_and_sets_late_records_aside(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    job = stateful.TravelStream(out)
    deliver(spark, landing, 0)
    deliver(spark, landing, 1)
    run(job, spark, landing, checkpoint)
    # Restart from the checkpoint with one more file; earlier output must not repeat.
    deliver(spark, landing, 2)
    run(job, spark, landing, checkpoint)

    alerts = sorted(
        (r.user_name, r.country_1, r.country_2, r.minutes_between)
        for r in job.alerts(spark).collect()
    )
    # r3 arrives twice, so ana's pair is reported once per copy; bo's late
    # login r4 takes no part, so r2 -> r5 (55 minutes) is bo's only pair.
    assert alerts == [("ana", "US", "DE", 30), ("ana", "US", "DE", 30), ("bo", "FR", "IT", 55)]
    assert [r.eventID for r in job.late_records(spark).collect()] == ["r4"]
    (summary,) = job.summary(spark).collect()
    assert (summary.total_logs, summary.total_anomalies, summary.has_threats) == (6, 3, True)


def test_dedup_stream_passes_each_id_once_across_restarts(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    job = stateful.DedupStream(out)
    deliver(spark, landing, 0)
    deliver(spark, landing, 1)
    run(job, spark, landing, checkpoint)
    deliver(spark, landing, 2)
    run(job, spark, landing, checkpoint)
    passed = sorted((r.eventID, r.file_name) for r in job.records(spark).collect())
    assert passed == [("r1", "f1.json"), ("r2", "f1.json"), ("r3", "f2.json"),
                      ("r4", "f2.json"), ("r5", "f3.json")]


def test_watermarks_are_exact_and_only_records_behind_are_shuffled(spark):
    # Made-up records that arrive within one minute; b and c are judged by what arrived strictly before them.
    rows = [("a", "09:00", "10:00:01"), ("b", "07:30", "10:00:01"), ("c", "07:30", "10:00:02"), ("d", "12:00", "10:00:03")]
    events = spark.createDataFrame(rows, "event_id string, at string, arrived string").selectExpr(
        "event_id", *[f"CAST('2024-05-01 ' || {c} AS TIMESTAMP_NTZ) AS {n}" for c, n in (("at", "event_time"), ("arrived", "received_at"))]
    )
    minutes = events.groupBy(F.expr(stateful.ARRIVAL_MINUTE).alias("_minute")).agg(F.max("event_time").alias("_max"))
    in_time, judged = stateful.TravelStream("unused")._judge(events, minutes.localCheckpoint(), None)
    assert [r.event_id for r in in_time.collect()] == ["d"]
    assert "hashpartitioning" not in in_time._jdf.queryExecution().toString()
    marks = {r.event_id: (r.watermark and f"{r.watermark:%H:%M}", r._late) for r in judged.collect()}
    assert marks == {"a": (None, False), "b": (None, False), "c": ("08:00", True)}


def test_stored_logins_are_not_shuffled_again_for_their_pairs(spark, capsys):
    # Made-up logins: every user logs in from two countries, five minutes apart.
    logins = spark.range(400).selectExpr(
        "concat('user', id % 200) AS user_name", "CAST(id AS STRING) AS event_id", "'192.0.2.1' AS ip_address",
        "TIMESTAMP_NTZ '2024-05-01 10:00:00' + make_dt_interval(0, 0, 5 * (id div 200)) AS event_time",
        "IF(id < 200, 'US', 'DE') AS country", "'ConsoleLogin' AS event_name",
    )
    stored = travel.deal_out(logins, 4).persist()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with more logins than a broadcast holds.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert stored.count() == 400
        pairs = travel.travel_pairs(stored)
        assert pairs.count() == 200
        pairs.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        stored.unpersist()
    plan = capsys.readouterr().out
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*ENSURE_REQUIREMENTS", plan)
    # Only cells, cells that meet, and these with their first login.
    assert len(shuffled) == 4 and sum("event_id" in columns for columns in shuffled) == 1


def test_writing_a_batch_keeps_what_is_stored_of_earlier_ones(spark, tmp_path):
    path, schema = str(tmp_path / "numbers"), spark.range(1).schema
    batches.write_batch(spark.range(3), path, 0)
    stored = batches.read_batch(spark, path, schema, 0).persist()
    assert stored.count() == 3
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    batches.write_batch(stored.where("id > 0"), path, 1)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == before
    stored.unpersist()
    # An attempt that is repeated replaces the first one, also without rows.
    batches.write_batch(spark.range(0), path, 1)
    assert sorted(map(tuple, batches.read_batches(spark, path, schema).collect())) == [(0, 0), (1, 0), (2, 0)]


def test_dedup_stream_looks_ids_up_without_python_and_keeps_the_first_arrival(spark, tmp_path, capsys):
    # Made-up records: copies of one id in one delivery, and two records without an id.
    arrivals = [("x", "10:02", "a.json"), ("x", "10:01", "c.json"), ("x", "10:01", "b.json"), (None, "10:01", "a.json"), (None, "10:01", "a.json")]
    rows = [record(i, "ana", "2024-05-01T10:00:00Z", "US", f"2024-05-01 {at}:00", name) for i, at, name in arrivals]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, TRAIL_RECORDS).write.parquet(landing)
    job = stateful.DedupStream(str(tmp_path / "out"))
    query = job.start(sources.record_stream(spark, landing), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    passed = sorted((r.eventID or "", r.file_name) for r in job.records(spark).collect())
    assert passed == [("", "a.json"), ("", "a.json"), ("x", "b.json")]
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Pandas" not in plan


def test_streamed_lake_loads_and_compacts_like_any_other(spark, tmp_path):
    landing, lake_dir, checkpoint = (str(tmp_path / d) for d in ("landing", "lake", "checkpoint"))

    def ids():
        return sorted(r.event_id for r in read_lake(spark, lake_dir).collect())

    deliver(spark, landing, 0)
    for index in (1, 2):
        ingest.start_lake_ingest(sources.record_stream(spark, landing), lake_dir, checkpoint).awaitTermination()
        deliver(spark, landing, index)
        lake_jobs.compact(spark, lake_dir)
    assert ids() == ["r1", "r2", "r3", "r4"]
    later = [record("n1", "ana", "2024-05-02T10:00:00Z", "US", "2024-05-02 10:01:00", "f4.json")]
    lake_jobs.run_etl(spark.createDataFrame(later, TRAIL_RECORDS), lake_dir)
    assert ids() == ["n1", "r1", "r2", "r3", "r4"]


def test_a_micro_batch_delivered_again_is_not_added_twice(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    events = lake_jobs.load_batch(spark.createDataFrame(DELIVERIES[0], TRAIL_RECORDS))
    for batch_id in (0, 0, 1):
        append_micro_batch(events, lake_dir, "stream-a", batch_id)
    append_micro_batch(events, lake_dir, "stream-b", 0)
    assert read_lake(spark, lake_dir).count() == 3 * len(DELIVERIES[0])


def test_line_stream_parses_each_file_once_across_restarts(spark, tmp_path):
    landing, good, bad, checkpoint = (str(tmp_path / d) for d in ("landing", "good", "bad", "checkpoint"))
    # Made-up log lines: one record and one cut off in the middle for each file.
    for name in ("a.json", "b.json"):
        lines = [(name, 1, '{"eventID": "e1"}'), (name, 2, '{"eventID": "e')]
        spark.createDataFrame(lines, RAW_LINES).write.mode("append").parquet(landing)
        for query in ingest.start_line_ingest(sources.line_stream(spark, landing), good, bad, checkpoint):
            query.awaitTermination()
    keys = ["file_name", "line_no"]
    assert sorted(map(tuple, spark.read.parquet(good).select(keys).collect())) == [("a.json", 1), ("b.json", 1)]
    assert sorted(map(tuple, spark.read.parquet(bad).select(keys).collect())) == [("a.json", 2), ("b.json", 2)]
