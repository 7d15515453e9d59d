"""Stored tables that change all at once: a reader sees the old table or the new one.

A table is a folder with rows by day and a list of versions:

* ``data/write=<id>/date=<day>``: rows of one day as one write left them.  Files
  are never changed.
* ``versions/<n>.json``: the folders that make up version n, and notes of the
  writer, such as how far its source has been read.

A write adds folders first and its version last, by a rename that fails if the
version is there.  So a write that breaks off changes nothing and leaves no lock,
and of two writers that started from one version only the first succeeds.  Folders
that no version of interest names may be expired by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class Version(NamedTuple):
    """A finished version: write ids by day, and the writer's notes.  Number 0 is the empty table."""

    number: int = 0
    days: dict[str, str] = {}
    notes: dict = {}


class Conflict(RuntimeError):
    """Another writer finished its version first."""


def _file_system(spark: SparkSession, root: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/versions")
    return jvm, path, path.getFileSystem(conf)


def current(spark: SparkSession, root: str) -> Version:
    """The latest finished version."""
    jvm, folder, files = _file_system(spark, root)
    if not files.exists(folder):
        return Version()
    numbers = [int(name[:-5]) for s in files.listStatus(folder) if (name := s.getPath().getName()).endswith(".json") and name[0] != "."]
    if not numbers:
        return Version()
    stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers)}.json"))
    try:
        content = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return Version(max(numbers), content["days"], content["notes"])


def _finish(spark: SparkSession, root: str, version: Version) -> None:
    jvm, folder, files = _file_system(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    draft, target = path(folder, f".{uuid.uuid4().hex}"), path(folder, f"{version.number}.json")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps({"days": version.days, "notes": version.notes}).encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.NONE
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(target), how)
    except Exception as error:
        files.delete(draft, False)
        if files.exists(target):
            raise Conflict(f"version {version.number} of {root} is there already") from error
        raise


def replace_days(rows: DataFrame, root: str, base: Version, days: Collection[date | None] | None, order: tuple[str, ...],
                 notes: dict | None = None) -> Version:
    """Replace some days of version ``base`` (None: the whole table) with ``rows``, which have a ``date`` column.

    Days that are named but have no rows go.  Each file is sorted by ``order``.
    """
    spark, write = rows.sparkSession, uuid.uuid4().hex
    (
        rows.hint("rebalance", "date")
        .sortWithinPartitions("date", *order)
        .write.partitionBy("date")
        .parquet(f"{root}/data/write={write}")
    )
    _, _, files = _file_system(spark, root)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/data/write={write}")
    new = {s.getPath().getName().removeprefix("date="): write for s in files.listStatus(folder) if s.isDirectory()}
    gone = set(base.days) if days is None else {NO_DATE if d is None else d.isoformat() for d in days}
    kept = {day: own for day, own in base.days.items() if day not in gone}
    version = Version(base.number + 1, dict(sorted((kept | new).items())), base.notes if notes is None else notes)
    _finish(spark, root, version)
    return version


def read(spark: SparkSession, root: str, schema: StructType, version: Version, wanted: Callable[[date], bool] | None = None) -> DataFrame:
    """Rows of a version with their ``date``; with ``wanted``, only the folders of such days are opened."""
    days = {d: w for d, w in version.days.items() if wanted is None or d != NO_DATE and wanted(date.fromisoformat(d))}
    stored = StructType([*schema.fields, StructField("write", StringType()), StructField("date", DateType())])
    if not days:
        return spark.createDataFrame([], stored).drop("write")
    paths = [f"{root}/data/write={write}/date={day}" for day, write in days.items()]
    return spark.read.schema(stored).option("basePath", f"{root}/data").parquet(*paths).drop("write")
