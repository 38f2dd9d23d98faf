"""An index of the users in each folder of a lake, to read a few users' events without scanning it.

The index is a table of (folder, hash of the user name) beside the lake, kept in
the same kind of versions. Lake folders never change once written, so bringing it
up to date means reading only the folders that joined since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailguard.schemas import EVENT_COLUMNS
from trailguard.sources.lake import Version, latest_version, publish, read_folders

INDEX_SCHEMA = "folder string, user_hash long"


def _index_dir(lake_dir: str) -> str:
    return f"{lake_dir}/user-index"


def _indexed(version: Version | None) -> dict[str, str]:
    """The part of the index that covers each lake folder."""
    return {folder: part for part, _, folder in (name.partition("/") for name in (version.folders if version else []))}


def folder_name() -> Column:
    """The lake folder that a row was read from."""
    return F.regexp_extract("_metadata.file_path", r"/events/(load=.*)/[^/]*$", 1)


def index_users(spark: SparkSession, lake_dir: str) -> None:
    """Add the folders that joined the lake since the last call, and forget those that left it."""
    index_dir = _index_dir(lake_dir)
    lake, old = latest_version(spark, lake_dir), latest_version(spark, index_dir)
    known = _indexed(old)
    folders = lake.folders if lake else []
    missing, part = [f for f in folders if f not in known], uuid.uuid4().hex
    if missing:
        found = read_folders(spark, lake_dir, missing).select(folder_name().alias("folder"), F.xxhash64("user_name").alias("user_hash"))
        found.distinct().write.parquet(f"{index_dir}/{part}")
    if missing or known.keys() - set(folders):
        publish(spark, index_dir, old or Version(), [f"{known.get(f, part)}/{f}" for f in folders])


def folders_of_users(spark: SparkSession, lake_dir: str, users: DataFrame) -> list[str]:
    """The lake's folders that may hold one of ``users`` (user_name): those the index names, and those it lacks."""
    lake = latest_version(spark, lake_dir)
    known = _indexed(latest_version(spark, _index_dir(lake_dir)))
    folders = lake.folders if lake else []
    parts = sorted({known[f] for f in folders if f in known})
    held = set()
    if parts:
        index = spark.read.schema(INDEX_SCHEMA).parquet(*[f"{_index_dir(lake_dir)}/{p}" for p in parts])
        wanted = users.where("user_name IS NOT NULL").select(F.xxhash64("user_name").alias("user_hash"))
        held = {r.folder for r in index.join(wanted, "user_hash", "left_semi").select("folder").distinct().collect()}
    return [f for f in folders if f in held or f not in known]


def events_of_users(spark: SparkSession, lake_dir: str, users: DataFrame) -> DataFrame:
    """Every lake row of ``users`` (user_name, exact text), as a search of the whole lake would find it."""
    rows = read_folders(spark, lake_dir, folders_of_users(spark, lake_dir, users)).select(*EVENT_COLUMNS)
    return rows.join(users.select("user_name"), "user_name", "left_semi").select(*EVENT_COLUMNS)
