"""Raw audit logs as JSON lines: files on storage, or lines already in a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailguard.functions import is_iso_time
from trailguard.schemas import RAW, RAW_COLUMNS


def read_json_logs(spark: SparkSession, raw_dir: str, schema: T.StructType = RAW) -> DataFrame:
    """Read every ``*.json`` file of a folder with the declared raw schema.

    A malformed line fails the read (FAILFAST) instead of becoming a row of
    nulls. A missing folder, or one without log files, is an error.
    """
    reader = (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.json")
        .option("mode", "FAILFAST")
    )
    try:
        df = reader.json(raw_dir)
    except AnalysisException as err:
        raise FileNotFoundError(f"no raw log folder at {raw_dir}") from err
    if not df.inputFiles():
        raise FileNotFoundError(f"no .json log files in {raw_dir}")
    return df


def read_log_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The lines (``value``) of every log file ``*.json`` of a folder, not yet parsed."""
    try:
        return spark.read.text(f"{raw_dir}/*.json")
    except AnalysisException as err:
        raise FileNotFoundError(f"no .json log files in {raw_dir}") from err


def write_json_logs(records: DataFrame, raw_dir: str) -> None:
    """Append records as JSON-lines files, ordered by eventTime then eventID.

    A range shuffle on the sort key gives each file a contiguous slice of the
    order, so reading the files in name order reproduces it. Null fields are
    written out. Each call adds files and keeps earlier ones.
    """
    keys = ["eventTime", "eventID"]
    (
        records.select(*RAW_COLUMNS)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("append")
        .option("ignoreNullFields", "false")
        .json(raw_dir)
    )


# White space of any kind around a line.
_EDGE_BLANKS = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"

MALFORMED_JSON = "malformed_json"
BAD_EVENT_TIME = "bad_event_time"


def parse_json_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse one JSON record per line with the raw schema.

    Blank lines are dropped. Adds ``record`` (the parsed struct, null when
    the line is not one complete JSON object) and ``reason`` (null for a good
    line, else ``malformed_json`` or ``bad_event_time``). Other columns are
    kept.
    """
    with_corrupt = T.StructType(RAW.fields + [T.StructField("_corrupt", T.StringType())])
    body = F.regexp_replace(F.col(text), _EDGE_BLANKS, "")
    parsed = (
        lines.withColumn("_body", body)
        .where(F.col("_body") != F.lit(""))
        .withColumn(
            "_parsed",
            F.from_json(
                F.col("_body"),
                with_corrupt,
                {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
            ),
        )
    )
    # As the only element of a list, the text is one JSON value with nothing before or after it.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("_body"), F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    malformed = ~(F.col("_body").startswith("{") & alone) | F.col("_parsed").isNull()
    event_time = F.col("_parsed.eventTime")
    bad_time = event_time.isNotNull() & ~is_iso_time(event_time)
    reason = F.when(malformed, F.lit(MALFORMED_JSON)).when(bad_time, F.lit(BAD_EVENT_TIME))
    record = F.struct(*[F.col(f"_parsed.{c}").alias(c) for c in RAW_COLUMNS])
    return (
        parsed.withColumn("reason", reason)
        .withColumn("record", F.when(F.col("reason").isNull(), record))
        .drop("_body", "_parsed")
    )
