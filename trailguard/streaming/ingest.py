"""Stateless streaming loads: delivered records into the lake, raw lines into records.

The lake records the last micro-batch it took from each stream together with
that batch's files, so a batch delivered again after a restart is not added
twice, and batch jobs work on the same lake. Parsed lines go to the Parquet
file sink, whose log does the same for readers of its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailguard.operators.normalize import log_files_only, normalize_records
from trailguard.schemas import RAW_COLUMNS
from trailguard.sources.lake import append_micro_batch
from trailguard.sources.rawjson import parse_json_lines


def start_writer(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def start_lake_ingest(
    records: DataFrame, lake_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append the '.json'-file records of a record stream to a new or existing lake.

    A present event time that is not ISO-8601 fails the micro-batch holding
    it, which stops the query before that batch is published.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        # The id stays the same over restarts from one checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        append_micro_batch(batch, lake_dir, stream, batch_id)

    rows = normalize_records(log_files_only(records))
    return start_writer(rows.writeStream.foreachBatch(append), checkpoint, once)


def start_line_ingest(
    lines: DataFrame,
    records_dir: str,
    quarantine_dir: str,
    checkpoint_root: str,
    once: bool = True,
) -> list[StreamingQuery]:
    """Parse a raw-line stream: good lines to ``records_dir``, bad ones to ``quarantine_dir``.

    Two queries over the same source, each with its own checkpoint, so each
    output is exactly-once on its own.
    """
    parsed = parse_json_lines(log_files_only(lines))
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS]
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    root = checkpoint_root.rstrip("/")
    return [
        start_writer(good.writeStream.format("parquet").option("path", records_dir), f"{root}/records", once),
        start_writer(bad.writeStream.format("parquet").option("path", quarantine_dir), f"{root}/quarantine", once),
    ]
