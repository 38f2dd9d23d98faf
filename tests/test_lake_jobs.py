"""Loading, refreshing, merging, compacting and exporting the lake."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import bag, duckdb_rows
from trailguard.plans import lake_jobs
from trailguard.schemas import EVENT_COLUMNS, RAW, TRAIL_RECORDS
from trailguard.sources import lake as lake_io
from trailguard.sources.rawjson import read_json_logs


def record(event_id, user, time, country="US", name="ConsoleLogin", **extra):
    rec = {
        "eventVersion": "1.08",
        "userIdentity": {"type": "IAMUser", "principalId": "P", "arn": "arn",
                         "accountId": "001", "userName": user},
        "eventTime": time, "eventSource": "signin", "eventName": name,
        "sourceIPAddress": "1.2.3.4", "country": country, "userAgent": "ua",
        "requestParameters": None, "responseElements": {"ConsoleLogin": "Success"},
        "eventID": event_id,
    }
    rec.update(extra)
    return rec


def write_lines(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def test_reads_only_json_files(spark, tmp_path):
    raw = tmp_path / "raw"
    write_lines(raw, "a.json", [json.dumps(record("e1", "u", "2024-01-01T00:00:05Z"))])
    write_lines(raw, "b.json", [json.dumps(record("e2", "u", "2024-01-01T00:00:06Z"))])
    write_lines(raw, "c.txt", [json.dumps(record("e3", "u", "2024-01-01T00:00:07Z"))])
    ids = sorted(r.eventID for r in read_json_logs(spark, str(raw)).collect())
    assert ids == ["e1", "e2"]


def test_missing_or_empty_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_json_logs(spark, str(tmp_path / "absent"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_json_logs(spark, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        lake_io.read_lake(spark, str(tmp_path / "no_lake"))


def test_raw_field_rules(spark, tmp_path):
    raw = tmp_path / "raw"
    no_user = record("e1", "x", "2024-01-01T00:00:05+02:00", tlsDetails={"v": 1})
    del no_user["userIdentity"]["userName"]
    numeric = record("e2", "u", "2024-01-01T00:00:05Z")
    numeric["userIdentity"]["accountId"] = 123456789012
    write_lines(raw, "a.json", [json.dumps(no_user), json.dumps(numeric)])
    records = read_json_logs(spark, str(raw)).withColumns(
        {"file_name": F.lit("a.json"), "received_at": F.lit(None).cast("timestamp_ntz")}
    )
    lake_dir = str(tmp_path / "lake")
    lake_jobs.rebuild_lake(records, lake_dir)
    rows = {r.event_id: r for r in lake_io.read_lake(spark, lake_dir).collect()}
    assert rows["e1"].user_name is None
    assert str(rows["e1"].event_time) == "2023-12-31 22:00:05"
    assert (rows["e1"].year, rows["e1"].month, rows["e1"].day) == (2023, 12, 31)
    assert rows["e2"].account_id == "123456789012"
    assert (rows["e2"].year, rows["e2"].month, rows["e2"].day) == (2024, 1, 1)


def records_df(spark, recs, file_name="f.json"):
    rows = [
        (r["eventVersion"], tuple(r["userIdentity"].values()), r["eventTime"], r["eventSource"],
         r["eventName"], r["sourceIPAddress"], r["country"], r["userAgent"],
         r["requestParameters"], (r["responseElements"]["ConsoleLogin"],), r["eventID"],
         file_name, None)
        for r in recs
    ]
    return spark.createDataFrame(rows, TRAIL_RECORDS)


def test_bad_time_fails_and_writes_nothing(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    lake_jobs.run_etl(records_df(spark, [record("e1", "u", "2024-01-02T00:00:00Z")]), lake_dir)
    before = bag(lake_io.read_lake(spark, lake_dir).collect())
    bad = records_df(spark, [record("e2", "u", "nope"), record("e3", "u", "2024-01-02T01:00:00Z")])
    with pytest.raises(ValueError):
        lake_jobs.run_etl(bad, lake_dir)
    with pytest.raises(ValueError):
        lake_jobs.rebuild_lake(bad, lake_dir)
    assert bag(lake_io.read_lake(spark, lake_dir).collect()) == before


def test_refresh_replaces_only_batch_days_and_is_idempotent(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    first = records_df(spark, [
        record("a", "u", "2024-01-01T10:00:00Z"),
        record("b", "u", "2024-01-02T10:00:00Z"),
        record("n", "u", None),
    ])
    lake_jobs.run_etl(first, lake_dir)
    second = records_df(spark, [record("c", "u", "2024-01-02T11:00:00Z")])
    lake_jobs.run_etl(second, lake_dir)
    lake_jobs.run_etl(second, lake_dir)
    rows = lake_io.read_lake(spark, lake_dir).collect()
    assert sorted(r.event_id for r in rows) == ["a", "c", "n"]
    null_day = [r for r in rows if r.event_id == "n"][0]
    assert (null_day.year, null_day.month, null_day.day) == (None, None, None)


def test_failed_login_still_alerts(spark, tmp_path):
    a = record("a", "u", "2024-01-01T10:00:00Z", "US")
    b = record("b", "u", "2024-01-01T10:05:00Z", "RU")
    b["responseElements"]["ConsoleLogin"] = "Failure"
    lake_dir = str(tmp_path / "lake")
    lake_jobs.run_etl(records_df(spark, [a, b]), lake_dir)
    from trailguard.operators.travel import impossible_travel_alerts

    alerts = impossible_travel_alerts(lake_io.read_lake(spark, lake_dir)).collect()
    assert [(r.country_1, r.country_2, r.minutes_between) for r in alerts] == [("US", "RU", 5)]


def test_upsert_matches_definition(spark, sf_dir):
    got = bag(lake_jobs.upsert_events_by_id(spark, sf_dir).collect())
    sql = f"""
    WITH batch AS (
      SELECT *, year(event_time)::BIGINT AS year, month(event_time)::BIGINT AS month,
             day(event_time)::BIGINT AS day
      FROM (SELECT eventVersion AS event_version, userIdentity.userName AS user_name,
             userIdentity.accountId AS account_id,
             CAST(CAST(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
             eventName AS event_name, sourceIPAddress AS ip_address, country,
             userAgent AS user_agent, eventID AS event_id, received_at
            FROM trail_records WHERE file_name LIKE '%.json') b
    )
    SELECT {", ".join(EVENT_COLUMNS)} FROM lake_events
    WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM batch WHERE event_id IS NOT NULL)
    UNION ALL
    SELECT {", ".join(EVENT_COLUMNS)} FROM batch WHERE event_id IS NULL
    """
    want = bag(duckdb_rows(sf_dir, sql))
    newest_ids = Counter(
        r[0] for r in duckdb_rows(
            sf_dir,
            "SELECT DISTINCT eventID FROM trail_records WHERE file_name LIKE '%.json' "
            "AND eventID IS NOT NULL",
        )
    )
    # Every batch id appears once; the rest equals the definition.
    by_id = Counter(r[8] for r in got.elements() if r[8] in newest_ids)
    assert set(by_id) == set(newest_ids) and set(by_id.values()) == {1}
    rest = Counter({k: v for k, v in got.items() if k[8] not in newest_ids})
    assert rest == want


def test_upsert_moves_a_record_out_of_a_day_it_leaves_empty(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    lake_jobs.run_etl(records_df(spark, [
        record("x", "u", "2024-01-01T10:00:00Z"), record("y", "u", "2024-01-05T10:00:00Z"),
    ]), lake_dir)
    moved = records_df(spark, [record("x", "u", "2024-01-02T10:00:00Z")])
    lake_jobs.upsert_lake(spark, moved, lake_dir)
    rows = lake_io.read_lake(spark, lake_dir).collect()
    assert sorted((r.event_id, r.day) for r in rows) == [("x", 2), ("y", 5)]
    # The same batch again changes no day, so nothing is written.
    before = lake_io.latest_version(spark, lake_dir)
    lake_jobs.upsert_lake(spark, moved, lake_dir)
    assert lake_io.latest_version(spark, lake_dir) == before


def test_repair_files_each_event_once_under_its_day(spark, data_root, tmp_path):
    from trailguard.sources.tables import lake_events

    tables_dir = f"{data_root}/odd"
    lake_dir = str(tmp_path / "lake")
    lake_io.append_lake(lake_events(spark, tables_dir), lake_dir)
    lake_jobs.repair(spark, lake_dir)
    want = duckdb_rows(tables_dir, lake_jobs.REPAIR_LAKE_SQL)
    assert bag(lake_io.read_lake(spark, lake_dir).collect()) == bag(want)
    before = lake_io.latest_version(spark, lake_dir)
    lake_jobs.repair(spark, lake_dir)
    assert lake_io.latest_version(spark, lake_dir) == before


def test_readers_keep_their_rows_while_the_lake_is_compacted(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    one = records_df(spark, [record("a", "u", "2024-01-01T10:00:00Z")])
    lake_io.append_lake(lake_jobs.load_batch(one), lake_dir)
    lake_io.append_lake(lake_jobs.load_batch(one), lake_dir)
    reader = lake_io.read_lake(spark, lake_dir)
    lake_jobs.compact(spark, lake_dir)
    assert reader.count() == lake_io.read_lake(spark, lake_dir).count() == 2


def test_json_files_load_with_bad_lines_set_aside(spark, tmp_path):
    raw, lake_dir, bad_dir = tmp_path / "raw", str(tmp_path / "lake"), str(tmp_path / "bad")
    good = json.dumps(record("e1", "u", "2024-01-01T00:00:05Z"))
    write_lines(raw, "a.json", [good, good, "", "{cut", json.dumps(record("e2", "u", "nope"))])
    write_lines(raw, "b.txt", [good])
    lake_jobs.load_json_files(spark, str(raw), lake_dir, bad_dir)
    assert [r.event_id for r in lake_io.read_lake(spark, lake_dir).collect()] == ["e1", "e1"]
    reasons = sorted(r.reason for r in spark.read.parquet(bad_dir).collect())
    assert reasons == ["bad_event_time", "malformed_json"]
    with pytest.raises(FileNotFoundError):
        lake_jobs.load_json_files(spark, str(tmp_path / "absent"), lake_dir, bad_dir)


def test_export_round_trip(spark, sf_dir, tmp_path):
    from trailguard.operators.normalize import normalize_records
    from trailguard.sources.tables import lake_events

    lake = lake_events(spark, sf_dir)
    raw_dir = str(tmp_path / "raw")
    lake_jobs.export_records(lake, raw_dir)
    lake_jobs.export_records(lake, raw_dir)
    back = spark.read.schema(RAW).option("mode", "FAILFAST").json(raw_dir)
    assert back.count() == 2 * lake.count()
    # Times lose only their fractions; every other lake field survives.
    again = normalize_records(back).select(*EVENT_COLUMNS[:9], "event_time")
    keep = [c for c in EVENT_COLUMNS[:9] if c not in ("event_time", "event_id")]
    src = bag(lake.where(F.col("event_id").isNotNull()).select(*keep).collect())
    out = bag(again.where(F.col("event_id").isNotNull()).select(*keep).collect())
    assert Counter({k: 2 * v for k, v in src.items()}) == out


def test_export_file_order(spark, tiny_dir, tmp_path):
    from trailguard.sources.tables import lake_events

    raw_dir = tmp_path / "raw"
    lake_jobs.export_records(lake_events(spark, tiny_dir), str(raw_dir))
    keys = []
    for part in sorted(raw_dir.glob("part-*.json")):
        for line in part.read_text().splitlines():
            rec = json.loads(line)
            assert "requestParameters" in rec
            keys.append((rec["eventTime"] is not None, rec["eventTime"] or "", rec["eventID"]))
    assert keys == sorted(keys)


def test_compact_keeps_rows_and_reduces_files(spark, sf_dir, tmp_path):
    from trailguard.sources.tables import lake_events

    lake_dir = str(tmp_path / "lake")
    for name in ("ConsoleLogin", "AssumeRole", "GetObject"):
        lake_io.append_lake(lake_events(spark, sf_dir).where(F.col("event_name") == name), lake_dir)
    before_files = lake_jobs.lake_file_count(spark, lake_dir)
    before = bag(lake_io.read_lake(spark, lake_dir).collect())
    lake_jobs.compact(spark, lake_dir)
    assert bag(lake_io.read_lake(spark, lake_dir).collect()) == before
    assert lake_jobs.lake_file_count(spark, lake_dir) < before_files


def test_persisted_alerts_rewrite_only_their_dates(spark, sf_dir, tmp_path):
    from trailguard.operators.travel import label_alerts, travel_pairs
    from trailguard.sources.tables import lake_events

    table = str(tmp_path / "alerts")
    alerts = label_alerts(travel_pairs(lake_events(spark, sf_dir)))
    lake_jobs.write_alert_table(alerts, table)
    lake_jobs.write_alert_table(alerts, table)
    total = alerts.count()
    assert lake_jobs.read_alert_table(spark, table).count() == total
    one_day = alerts.where(F.to_date("login_time_1") == F.to_date(F.lit("2024-03-01")))
    lake_jobs.write_alert_table(one_day.limit(1), table)
    assert lake_jobs.read_alert_table(spark, table).count() == total - one_day.count() + 1


def test_alert_table_without_alerts_is_empty(spark, tiny_dir, tmp_path):
    lake = spark.read.parquet(f"{tiny_dir}/lake_events.parquet").where("event_name <> 'ConsoleLogin'")
    lake.write.parquet(f"{tmp_path}/lake_events.parquet")
    stored = lake_jobs.persist_daily_alerts(spark, str(tmp_path))
    assert stored.count() == 0 and stored.columns[-1] == "alert_date"


def test_lines_of_any_white_space_are_skipped(spark):
    blanks = spark.createDataFrame([(t,) for t in ("\f", "\u00a0 \t", "\u2003", "")], "line string")
    assert lake_jobs.parse_json_lines(blanks).count() == 0
    (row,) = lake_jobs.parse_json_lines(spark.createDataFrame([('\u00a0{"eventID":"a"}\f',)], "line string")).collect()
    assert row.record.eventID == "a" and row.reason is None
