"""Live impossible-travel detection and record dedup over a record stream.

The detector is a ``foreachBatch`` function. Its outputs and state are Parquet
tables partitioned by micro-batch id: a batch writes its outputs first and a
one-row ``meta`` entry last, and a batch counts as done once its meta entry
exists. State is read from the latest done batch before the current one, so
a batch that is replayed after a failure reads the same state and overwrites
its own earlier outputs: outputs are exactly-once even though
``foreachBatch`` itself is at-least-once.

The stream is expected in arrival (``received_at``) order, with records of
equal arrival time in the same micro-batch, as a landing folder of delivered
files gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from trailguard.operators.normalize import log_files_only, normalize_records
from trailguard.operators.timeline import max_of_earlier
from trailguard.operators.travel import (
    DEFAULT_WINDOW_MINUTES,
    deal_out,
    label_alerts,
    select_logins,
    travel_pairs,
)
from trailguard.schemas import ALERT_COLUMNS, TRAIL_RECORDS
from trailguard.streaming.batches import (
    BATCH_COLUMN,
    latest_batch,
    read_batch,
    read_batches,
    write_batch,
)
from trailguard.streaming.ingest import start_writer

DEFAULT_ALLOWANCE_MINUTES = 60

TS = T.TimestampNTZType()
L = T.LongType()
S = T.StringType()

ALERTS = T.StructType(
    [
        T.StructField("user_name", S),
        T.StructField("country_1", S),
        T.StructField("ip_1", S),
        T.StructField("login_time_1", TS),
        T.StructField("country_2", S),
        T.StructField("ip_2", S),
        T.StructField("login_time_2", TS),
        T.StructField("minutes_between", L),
        T.StructField("alert_reason", S),
    ]
)

LATE = T.StructType(
    [
        T.StructField("eventID", S),
        T.StructField("file_name", S),
        T.StructField("received_at", TS),
        T.StructField("event_time", TS),
        T.StructField("watermark", TS),
    ]
)

TRAVEL_META = T.StructType(
    [
        T.StructField("max_event_time", TS),
        T.StructField("total_logs", L),
    ]
)

LOGIN_BUFFER = T.StructType(
    [
        T.StructField("user_name", S),
        T.StructField("event_time", TS),
        T.StructField("event_name", S),
        T.StructField("ip_address", S),
        T.StructField("country", S),
        T.StructField("event_id", S),
    ]
)

ARRIVAL_MINUTE = "date_trunc('minute', received_at)"

# Keeps state on disk, so that it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchJob:
    """Bookkeeping shared by the ``foreachBatch`` jobs."""

    meta_schema: T.StructType

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def previous(self, spark: SparkSession, batch_id: int):
        """(batch id, meta row) of the latest done batch before ``batch_id``."""
        return latest_batch(spark, self.path("meta"), self.meta_schema, batch_id)

    def done(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Rows of output ``name`` from done batches."""
        meta = read_batches(spark, self.path("meta"), self.meta_schema)
        rows = read_batches(spark, self.path(name), schema)
        if BATCH_COLUMN not in meta.columns or BATCH_COLUMN not in rows.columns:
            return spark.createDataFrame([], schema)
        ids = meta.select(BATCH_COLUMN).distinct()
        return rows.join(ids, BATCH_COLUMN, "left_semi").drop(BATCH_COLUMN)

    def meta(self, spark: SparkSession) -> DataFrame:
        meta = read_batches(spark, self.path("meta"), self.meta_schema)
        return meta.drop(BATCH_COLUMN) if BATCH_COLUMN in meta.columns else meta

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
        return start_writer(stream.writeStream.foreachBatch(self.process), checkpoint, once)


class TravelStream(BatchJob):
    """Impossible-travel alerts over a record stream, late records set aside.

    A record is late when its event time is more than ``allowance_minutes``
    before the largest event time of all records that arrived strictly
    earlier. Late records go to the ``late`` output and take no part in
    detection. The state is the largest event time seen and a buffer of the
    logins recent enough to pair with a record that is not late: anything
    older than that maximum minus the allowance and the detection window
    can no longer pair, so the buffer is bounded by the stream's rate, not
    its length.
    """

    meta_schema = TRAVEL_META

    def __init__(
        self,
        out_dir: str,
        allowance_minutes: int = DEFAULT_ALLOWANCE_MINUTES,
        max_minutes: int = DEFAULT_WINDOW_MINUTES,
    ):
        super().__init__(out_dir)
        self.allowance_minutes = allowance_minutes
        self.max_minutes = max_minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_id, prev = self.previous(spark, batch_id)
        prev_max = prev.max_event_time if prev is not None else None

        records = normalize_records(log_files_only(batch), keep=("received_at", "file_name"))
        events = records.select(*LOGIN_BUFFER.fieldNames(), "received_at", "file_name").persist()
        try:
            self._detect(spark, events, batch_id, prev_id, prev_max)
        finally:
            events.unpersist()

    def _judge(self, events: DataFrame, minutes: DataFrame, prev_max) -> tuple[DataFrame, DataFrame]:
        """(records surely in time, the others with ``watermark`` and ``_late``) of a micro-batch.

        No record's watermark is above what its minute of arrival and those before
        reached. Only records behind that need their exact watermark, and within
        their minute only records ahead of all earlier minutes can raise it. The
        rest is never shuffled. ``minutes`` has one row per minute of arrival.
        """
        allowance = F.expr(f"INTERVAL {int(self.allowance_minutes)} MINUTES")
        carried = F.lit(prev_max).cast("timestamp_ntz")
        before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
        reached = minutes.select("_minute", "_max", F.greatest(F.max("_max").over(before), carried).alias("_reached"))
        timed = events.where(F.col("event_time").isNotNull())
        compared = timed.withColumn("_minute", F.expr(ARRIVAL_MINUTE)).join(F.broadcast(reached), "_minute", "left")
        behind = F.col("event_time") < F.greatest("_reached", "_max") - allowance
        ahead = F.col("_reached").isNull() | (F.col("event_time") > F.col("_reached"))
        compared = compared.withColumn("_behind", F.coalesce(behind, F.lit(False))).drop("_minute", "_max")
        # Minute-wide buckets spread even a short micro-batch over many tasks.
        judged = max_of_earlier(
            compared.where(ahead), "received_at", "event_time", "_before", bucket_minutes=1,
            asked=compared.where("_behind"),
        ).withColumn("watermark", F.greatest("_before", "_reached") - allowance)
        late = F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark"))
        return compared.where("NOT _behind"), judged.withColumn("_late", late)

    def _detect(self, spark, events, batch_id, prev_id, prev_max) -> None:
        minutes = events.groupBy(F.expr(ARRIVAL_MINUTE).alias("_minute")).agg(
            F.max("event_time").alias("_max"), F.count(F.lit(1)).alias("_n")
        ).persist()
        # This first pass also stores the events, which the later steps read at the same time.
        stats = minutes.agg(F.max("_max").alias("_mx"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_n")).first()
        new_max = max([t for t in (prev_max, stats["_mx"]) if t is not None], default=None)
        in_time, judged = self._judge(events, minutes, prev_max)
        judged = judged.persist()
        buffer = (
            read_batch(spark, self.path("buffer"), LOGIN_BUFFER, prev_id)
            if prev_id is not None
            else spark.createDataFrame([], LOGIN_BUFFER)
        )
        columns = LOGIN_BUFFER.fieldNames()
        logins = select_logins(in_time.select(*columns).union(judged.where("NOT _late").select(*columns)))
        both = buffer.withColumn("_new", F.lit(False)).unionByName(logins.withColumn("_new", F.lit(True)))
        both = deal_out(both, int(spark.conf.get("spark.sql.shuffle.partitions"))).persist()
        try:
            write_batch(
                judged.where(F.col("_late")).select(
                    F.col("event_id").alias("eventID"), "file_name", "received_at",
                    "event_time", "watermark",
                ),
                self.path("late"),
                batch_id,
            )
            kept = both
            if new_max is not None:
                keep_from = F.lit(new_max).cast("timestamp_ntz") - F.expr(
                    f"INTERVAL {int(self.allowance_minutes + self.max_minutes + 1)} MINUTES"
                )
                kept = both.where(F.col("event_time") >= keep_from)
            # Before the pairs, whose joins need the logins stored to find them dealt out.
            # The few that are kept go to few files.
            write_batch(kept.select(*columns).hint("rebalance"), self.path("buffer"), batch_id)

            pairs = travel_pairs(both, self.max_minutes, carry=("_new",))
            alerts = label_alerts(pairs.where(F.col("_new_1") | F.col("_new_2")))
            write_batch(alerts, self.path("alerts"), batch_id)
        finally:
            both.unpersist()
            judged.unpersist()
            minutes.unpersist()
        meta = spark.createDataFrame([(new_max, int(stats["_n"]))], TRAVEL_META)
        write_batch(meta, self.path("meta"), batch_id)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.done(spark, "alerts", ALERTS).select(*ALERT_COLUMNS)

    def late_records(self, spark: SparkSession) -> DataFrame:
        return self.done(spark, "late", LATE)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row: records ingested, alerts raised, and whether any threat exists."""
        totals = self.meta(spark).agg(
            F.coalesce(F.sum("total_logs"), F.lit(0)).cast("long").alias("total_logs"),
        )
        alerts = self.alerts(spark).select(F.count(F.lit(1))).scalar()
        return totals.select(
            "total_logs",
            alerts.alias("total_anomalies"),
        ).withColumn("has_threats", F.col("total_anomalies") > F.lit(0))


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct users per whole hour of the later login."""
    start = F.date_trunc("hour", F.col("login_time_2")).cast("timestamp_ntz")
    return (
        alerts.groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("user_name").alias("users"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "alerts",
            "users",
        )
    )


class DedupStream:
    """Pass each record id's first arrival once; records without an id all pass.

    Within a micro-batch the earliest arrival of an id wins (smallest file
    name on a tie); ids passed by an earlier batch are dropped. Which ids have
    passed is kept in Spark's state store, where a micro-batch looks up only its
    own ids, however many came before. A batch that is replayed after a failure
    finds the same state and overwrites its own earlier output.
    """

    def __init__(self, out_dir: str):
        self.path = f"{out_dir.rstrip('/')}/records"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the first arrivals among records and, marked ``_new``, the ids seen for the first time."""
        placed = batch.withColumn("_place", F.monotonically_increasing_id())
        # Records without an id are numbered, so that each is a group of its own.
        numbered = placed.withColumn("_number", F.when(F.col("eventID").isNull(), F.col("_place")))
        # File names compare by code point, which is also their binary order. Of equal arrivals the first read passes.
        arrival = F.when(~F.col("_new"), F.struct("received_at", "file_name", "_place"))
        # Dealt out first, the records are sorted once and not again on the way.
        ids = numbered.repartition("eventID", "_number").groupBy("eventID", "_number")
        first = ids.agg(
            F.min_by(F.struct(*TRAIL_RECORDS.fieldNames()), arrival).alias("record"), F.max("_new").alias("_new")
        )
        write_batch(first.where("_new OR eventID IS NULL").select("record.*"), self.path, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
        stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        records = log_files_only(stream).select(*TRAIL_RECORDS.fieldNames())
        new_ids = records.select("eventID").where(F.col("eventID").isNotNull()).dropDuplicates(["eventID"])
        both = records.withColumn("_new", F.lit(False)).unionByName(
            new_ids.withColumn("_new", F.lit(True)), allowMissingColumns=True
        )
        return start_writer(both.writeStream.foreachBatch(self.process), checkpoint, once)

    def records(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path, TRAIL_RECORDS).select(*TRAIL_RECORDS.fieldNames())
