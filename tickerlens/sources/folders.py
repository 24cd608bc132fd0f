"""Folders on any storage Spark can reach: moving them, and tables made of several.

A versioned table keeps its rows in parts (the months of the price table, the
batches of a stream), each in a folder of its own that is never changed. A
version lists the folders in use. Writers store new parts first and then
publish a version by renaming its list into place, so that readers see the
old table or the new one, whole, wherever a writer stops. Of two writers that
publish at once, the second tries again on top of the first's version, or
fails if it was made from the version before. Replaced parts stay where they are:
:func:`unused_folders` names them for whoever cleans up.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"
LISTING = "part string, folder string"
PUBLISH_TRIES = 20


def _located(spark: SparkSession, path: str):
    """The storage of a path, and the path in the form it takes there."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def folder_exists(spark: SparkSession, path: str) -> bool:
    storage, located = _located(spark, path)
    return storage.exists(located)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; its new name must be free."""
    storage, located = _located(spark, target)
    if storage.exists(located) or not storage.rename(_located(spark, source)[1], located):
        raise FileExistsError(f"{source} can't become {target}: the name is taken or the folder is gone")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, none if it is missing."""
    storage, located = _located(spark, path)
    return [entry.getPath().getName() for entry in storage.listStatus(located)] if storage.exists(located) else []


def fresh_name(name: str) -> str:
    """A name nobody else uses; of the same start, later ones sort behind earlier ones."""
    return f"{name}-{time.time_ns():016x}{uuid.uuid4().hex[:6]}"


def last_version(spark: SparkSession, table: str) -> int:
    return max((int(name) for name in names_in(spark, f"{table}/{VERSIONS}") if name.isdigit()), default=0)


def live_parts(spark: SparkSession, table: str, version: int | None = None) -> dict[str, str]:
    """The folder (below ``table``) of each part of a version, by default the current one."""
    version = last_version(spark, table) if version is None else version
    if not version:
        return {}
    listing = spark.read.schema(LISTING).parquet(f"{table}/{VERSIONS}/{version:010d}")
    return {row["part"]: row["folder"] for row in listing.collect()}


def publish(
    spark: SparkSession,
    table: str,
    added: dict[str, str],
    dropped: dict[str, str] | None = None,
    made_from: int | None = None,
) -> None:
    """Make the next version: parts in new folders, without the dropped ones, all others as they are.

    A part is dropped only if it still lies in the given folder. With
    ``made_from``, the version that the new parts were made from, any other
    version that came between is an error: its rows would be lost.
    """
    for _ in range(PUBLISH_TRIES):
        version = last_version(spark, table)
        if made_from not in (None, version):
            break
        parts = live_parts(spark, table, version).items() - (dropped or {}).items()
        written = f"{table}/{VERSIONS}/{fresh_name('_next')}"
        spark.createDataFrame(sorted((dict(parts) | added).items()), LISTING).coalesce(1).write.parquet(written)
        try:
            return move_folder(spark, written, f"{table}/{VERSIONS}/{version + 1:010d}")
        except FileExistsError:
            continue
    raise RuntimeError(f"other jobs have changed {table} meanwhile")


def read_parts(
    spark: SparkSession, table: str, schema: T.StructType, parts: Iterable[str] | None = None
) -> DataFrame:
    """Rows of the current version, or of some of its parts. A table without parts is empty."""
    live = live_parts(spark, table)
    chosen = live if parts is None else [part for part in parts if part in live]
    paths = [f"{table}/{folder}" for folder in sorted({live[part] for part in chosen})]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders below ``table`` that hold no part of the current version: replaced ones, and those of stopped writers."""
    used = {folder.split("/")[0] for folder in live_parts(spark, table).values()}
    return sorted(name for name in names_in(spark, table) if name != VERSIONS and name not in used)
