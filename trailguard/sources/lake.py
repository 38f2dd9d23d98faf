"""The day-partitioned Parquet event lake.

Every write adds new day folders under ``events/`` and then publishes, as one
small file under ``versions/``, which folders joined and left the lake. Readers
follow these files, so they see a write whole or not at all, and a write that
stops halfway changes nothing. Every tenth file lists all folders and starts a
new block, so that reading a version takes one block, however long the lake's
history is. Earlier versions stay readable.

One writer may work at a time; a write that finds another's version published
in the meantime fails. Folders that no version in use names can be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Container, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.schemas import EVENT_COLUMNS, EVENTS, PARTITION_COLUMNS
from trailguard.session import path_exists

VERSION_SCHEMA = "version long, added array<string>, removed array<string>, streams map<string, long>"
#: Versions in a block.
BLOCK = 10


@dataclass(frozen=True)
class Version:
    """What the lake consists of: its day folders, and the last micro-batch taken from each stream."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)


def _block(spark: SparkSession, lake_dir: str, block: int) -> DataFrame | None:
    path = f"{lake_dir}/versions/{block}"
    return spark.read.schema(VERSION_SCHEMA).parquet(path) if path_exists(spark, path) else None


def _last_block(spark: SparkSession, lake_dir: str) -> int:
    """The number of the newest block, -1 without any; looks at few folders, since blocks have no gaps."""
    beyond = 1
    while path_exists(spark, f"{lake_dir}/versions/{beyond - 1}"):
        beyond *= 2
    low, high = beyond // 2 - 1, beyond - 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if path_exists(spark, f"{lake_dir}/versions/{middle}") else (low, middle)
    return low


def _version(files: DataFrame | None, number: int | None = None) -> Version | None:
    """The last version of a block, or the one with a number; None if the block lacks it."""
    entries = sorted(files.collect()) if files is not None else []
    entries = [e for e in entries if number is None or e.version <= number]
    if not entries or number not in (None, entries[-1].version):
        return None
    folders: dict[str, None] = {}
    for entry in entries:
        removed = set(entry.removed)
        folders = {f: None for f in folders if f not in removed} | dict.fromkeys(entry.added)
    return Version(entries[-1].version, list(folders), entries[-1].streams)


def lake_version(spark: SparkSession, lake_dir: str, number: int) -> Version | None:
    """The published state of a lake after its ``number``-th write, counted from 1; None if there was none."""
    return _version(_block(spark, lake_dir, (number - 1) // BLOCK), number)


def latest_version(spark: SparkSession, lake_dir: str) -> Version | None:
    """The published state of a lake, or None where there is none yet."""
    last = _last_block(spark, lake_dir)
    # A write that stopped halfway may have left an empty block behind the last one.
    return _version(_block(spark, lake_dir, last)) or _version(_block(spark, lake_dir, last - 1))


def read_folders(spark: SparkSession, lake_dir: str, folders: Collection[str]) -> DataFrame:
    """The rows of some of the lake's folders."""
    if not folders:
        return spark.createDataFrame([], EVENTS)
    root = f"{lake_dir}/events"
    return spark.read.schema(EVENTS).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders])


def read_lake(spark: SparkSession, lake_dir: str, days: Container[str] | None = None) -> DataFrame:
    """Scan the lake's current files; year, month and day come back from the folder names.

    With ``days`` (see ``day_name``), only the files of these days are listed and read.
    """
    version = latest_version(spark, lake_dir)
    if version is None:
        raise FileNotFoundError(f"no lake at {lake_dir}")
    folders = [f for f in version.folders if days is None or _day(f) in days]
    return read_folders(spark, lake_dir, folders).select(*EVENT_COLUMNS)


def _day(folder: str) -> str:
    return folder.partition("/")[2]


def _write(events: DataFrame, lake_dir: str) -> list[str]:
    """Store rows in new day folders, not yet part of the lake, and name these folders."""
    load = f"load={uuid.uuid4().hex}"
    path = f"{lake_dir}/events/{load}"
    # Rows of one day go to the same writer task so a day gets few files;
    # adaptive execution splits a day too big for one task and merges small ones.
    days = events.select(*EVENT_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    days.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    files = events.sparkSession.read.schema(EVENTS).parquet(path).inputFiles()
    depth = len(PARTITION_COLUMNS)
    return sorted({"/".join([load, *f.split("/")[-depth - 1 : -1]]) for f in files})


def publish(spark: SparkSession, lake_dir: str, old: Version, folders: list[str], streams: dict[str, int] | None = None) -> None:
    """Make ``folders`` the version of the lake that follows ``old``."""
    latest = latest_version(spark, lake_dir)
    if (latest.number if latest else 0) != old.number:
        raise RuntimeError(f"another writer changed the lake at {lake_dir}; run this write again")
    number = old.number + 1
    known = set() if number % BLOCK == 1 else set(old.folders)
    row = (number, [f for f in folders if f not in known], sorted(known - set(folders)), old.streams | (streams or {}))
    # A single file, which the commit renames into place: readers find all of it or none.
    entry = spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1)
    entry.write.mode("append").parquet(f"{lake_dir}/versions/{(number - 1) // BLOCK}")


def refresh_lake(events: DataFrame, lake_dir: str, emptied: Iterable[str] = ()) -> None:
    """Replace the days present in ``events`` and keep all others.

    ``emptied`` names days (``day_name``) that go even if ``events`` has no row for them.
    """
    old = latest_version(events.sparkSession, lake_dir) or Version()
    new = _write(events, lake_dir)
    replaced = {_day(f) for f in new} | set(emptied)
    kept = [f for f in old.folders if _day(f) not in replaced]
    publish(events.sparkSession, lake_dir, old, kept + new)


def replace_lake(events: DataFrame, lake_dir: str) -> None:
    """Make ``events`` the whole lake; days absent from it are gone."""
    old = latest_version(events.sparkSession, lake_dir) or Version()
    new = _write(events, lake_dir)
    publish(events.sparkSession, lake_dir, old, new)


def append_lake(events: DataFrame, lake_dir: str) -> None:
    """Add rows to the lake beside those it holds."""
    old = latest_version(events.sparkSession, lake_dir) or Version()
    new = _write(events, lake_dir)
    publish(events.sparkSession, lake_dir, old, old.folders + new)


def append_micro_batch(events: DataFrame, lake_dir: str, stream: str, batch_id: int) -> None:
    """Add a stream's micro-batch once, however often the stream delivers it.

    The list of folders and the number of the batch are published together.
    Streams deliver their batches in order, so the last number is enough.
    """
    old = latest_version(events.sparkSession, lake_dir) or Version()
    if old.streams.get(stream, -1) >= batch_id:
        return
    new = _write(events, lake_dir)
    publish(events.sparkSession, lake_dir, old, old.folders + new, {stream: batch_id})


def day_name() -> F.Column:
    """The name of a row's day folder."""
    parts = [
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        for c in PARTITION_COLUMNS
    ]
    return F.concat_ws("/", *parts)


def changed_days(before: DataFrame, after: DataFrame) -> list[str]:
    """The days whose rows differ between two states of the lake, repeats counted."""
    digest = F.xxhash64(F.to_json(F.struct(*EVENT_COLUMNS))).cast("decimal(38,0)")
    old = before.select(day_name().alias("day_name"), F.lit(-1).alias("n"), (-digest).alias("digest"))
    new = after.select(day_name().alias("day_name"), F.lit(1).alias("n"), digest.alias("digest"))
    sums = old.union(new).groupBy("day_name").agg(F.sum("n").alias("n"), F.sum("digest").alias("digest"))
    return [r.day_name for r in sums.where("n <> 0 OR digest <> 0").collect()]


def update_lake(before: DataFrame, after: DataFrame, lake_dir: str) -> None:
    """Turn the lake's rows ``before`` into ``after``, writing only the days that differ.

    ``before`` must hold every row of each day that either side touches.
    """
    changed = changed_days(before, after)
    if changed:
        refresh_lake(after.where(day_name().isin(changed)), lake_dir, emptied=changed)


def day_keys(events: DataFrame) -> DataFrame:
    """The distinct (year, month, day) partitions of some rows."""
    return events.select(*PARTITION_COLUMNS).distinct()
