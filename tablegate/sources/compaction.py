"""Merging the small files of a table stored by day, while it stays whole for its readers.

Merged files are written aside, in a folder that no scan of the table sees, and
the files that they replace stay where they are. One small record then names
both, and from then on :func:`live_files` counts the merged files instead of
the replaced ones. So a stop at any time leaves the table as it was before or
after, and queries that still read the old files go on.

A compacted table is read through :func:`read_live`. Replaced files can be
deleted by the table's owner once no query reads them. Appends may go on
meanwhile, but only one compaction of a table may run at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.sources.tables import DAY, DEFAULT_FORMAT, _fs, read_json_marker, write_text

#: Size up to which files are merged.
TARGET_BYTES = 128 * 1024 * 1024

_ASIDE = "_compacted"
_GROUP = "merged_group"


@dataclass(frozen=True)
class DataFile:
    """A data file by its path below the table, with the folder name of its day."""

    path: str
    day: str
    size: int


def _data_files(spark: SparkSession, root: str, below: str = "") -> dict[str, int]:
    """Size of each data file under ``root``/``below`` by its path under ``root``, without hidden folders."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return {}
    start = len(fs.makeQualified(base).toString()) + 1
    found, listing = {}, fs.listFiles(_fs(spark, f"{root}/{below}")[1] if below else base, True)
    while listing.hasNext():
        file = listing.next()
        path = file.getPath().toString()[start:]
        if not any(part[0] in "._" for part in path[len(below):].strip("/").split("/")):
            found[path] = file.getLen()
    return found


def live_files(spark: SparkSession, path: str) -> list[DataFile]:
    """The files that hold the table's rows now."""
    path = path.rstrip("/")
    files = [DataFile(name, name.split("/")[0], size) for name, size in _data_files(spark, path).items()]
    fs, aside = _fs(spark, f"{path}/{_ASIDE}")
    replaced: set[str] = set()
    for status in fs.listStatus(aside) if fs.exists(aside) else []:
        # A record that was cut off while it was written can't be read, and changes nothing.
        record = status.isFile() and read_json_marker(spark, status.getPath().toString())
        if record:
            replaced.update(record["replaced"])
            files += [DataFile(*file) for file in record["merged"]]
    return [file for file in files if file.path not in replaced]


def read_live(spark: SparkSession, path: str, schema: StructType | str | None = None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The table's rows. A table without files needs a ``schema``."""
    return _read(spark, path, live_files(spark, path), fmt, schema)


def _read(spark: SparkSession, path: str, files: list[DataFile], fmt: str, schema: StructType | str | None = None) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load([f"{path.rstrip('/')}/{file.path}" for file in files])


def mergeable(files: list[DataFile], target: int = TARGET_BYTES) -> list[list[DataFile]]:
    """Groups of files to merge: afterwards a day has one file, or no two that together stay below ``target``.

    Each file joins the first group with room for it, so any two groups exceed
    the target together. Files that stay alone aren't listed.
    """
    days: dict[str, list[DataFile]] = {}
    for file in files:
        days.setdefault(file.day, []).append(file)
    groups: list[list[DataFile]] = []
    for own in days.values():
        if sum(file.size for file in own) <= target:
            groups.append(own)
            continue
        rooms: list[tuple[int, list[DataFile]]] = []
        for file in sorted(own, key=lambda f: (-f.size, f.path)):
            at = next((k for k, (size, _) in enumerate(rooms) if size + file.size < target), len(rooms))
            size, group = rooms[at] if at < len(rooms) else (0, [])
            rooms[at:at + 1] = [(size + file.size, [*group, file])]
        groups += [group for _, group in rooms]
    return [group for group in groups if len(group) > 1]


def compact(spark: SparkSession, path: str, target: int = TARGET_BYTES, fmt: str = DEFAULT_FORMAT) -> int:
    """Merge the table's small files; returns how many files were replaced.

    Merged files can come out smaller than their parts together, so the table
    is looked at again until nothing is left to merge.
    """
    path, replaced = path.rstrip("/"), 0
    while groups := mergeable(live_files(spark, path), target):
        _merge(spark, path, groups, fmt)
        replaced += sum(map(len, groups))
    return replaced


def _merge(spark: SparkSession, path: str, groups: list[list[DataFile]], fmt: str) -> None:
    """Write each group as one file, all groups in one job, then record the exchange."""
    run = f"{_ASIDE}/{uuid.uuid4().hex}"
    old = [file for group in groups for file in group]
    # A file is known by its folder and name, which no other file of the table shares.
    places = spark.createDataFrame([("/".join(file.path.split("/")[-2:]), k) for k, group in enumerate(groups) for file in group],
                                   f"merged_file string, {_GROUP} int")
    rows = _read(spark, path, old, fmt).withColumn("merged_file", F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0))
    (rows.join(F.broadcast(places), "merged_file").drop("merged_file").repartition(len(groups), _GROUP)
     .write.format(fmt).option("maxRecordsPerFile", 0).partitionBy(_GROUP).save(f"{path}/{run}"))
    merged = [(name, groups[int(name.split(f"{_GROUP}=")[1].split("/")[0])][0].day, size)
              for name, size in _data_files(spark, path, run).items()]
    write_text(spark, f"{path}/{run}.json", json.dumps({"replaced": [file.path for file in old], "merged": merged}))
