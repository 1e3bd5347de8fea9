"""Stored tables: overwrite, append and read by path, plus completion checks.

Tables are Parquet folders written through Spark's file committer. A
finished write leaves the committer's ``_SUCCESS`` marker; a write that
stopped part way does not, which is how :func:`is_complete` tells a whole
table from a broken one. Parquet overwrite is not atomic (the old files go
before the new ones land), so callers never overwrite a table they read in
the same job.

A table may be stored by day, with one folder per value of :data:`DAY`. Then
:func:`replace_days` changes single days and leaves all other files alone.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"

#: Folder column of tables stored by day. It is no column of the table: readers drop it.
DAY = "stored_day"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a committed write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``; ``overwrite`` replaces both rows and schema.

    With ``partition_by`` the stored folders are ``col=value`` so that filters
    on those columns read only their partitions. Dynamic partition overwrite
    is not used: an overwrite replaces the whole table.
    """
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
               schema: StructType | None = None, days: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Latest stored state of a table; with ``days`` only those folders of a table stored by day are read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.load(path)
    return (table if days is None else table.filter(among(F.col(DAY), days))).drop(DAY)


def among(day: Column, days: Sequence[dt.date | None]) -> Column:
    """True where ``day`` is one of ``days``; NULL is a day of its own."""
    known = [d for d in days if d is not None]
    return F.coalesce(day.isin(known), F.lit(None in days)) if known else day.isNull() & F.lit(None in days)


def write_by_day(df: DataFrame, path: str, day: Column, fmt: str = DEFAULT_FORMAT, mode: str = "overwrite",
                 gathered: bool = False) -> None:
    """Write ``df`` to ``path`` with one folder per ``day``.

    Rows are brought together by day first, so that a day has few files; busy
    days are split over several tasks. Rows that are ``gathered`` by day already
    are written where they are.
    """
    rows = df.withColumn(DAY, day)
    write_table(rows if gathered else rows.hint("rebalance", DAY), path, fmt, partition_by=[DAY], mode=mode)


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    fs, p = _fs(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()


def replace_days(df: DataFrame, path: str, day: Column, days: Sequence[dt.date | None], fmt: str = DEFAULT_FORMAT,
                 gathered: bool = False) -> None:
    """Replace the rows of ``days`` in a table stored by day with those of ``df``, which holds no other days.

    Files of other days are neither read nor written. Days for which ``df`` has
    no rows are left with an empty file. ``df`` may not read the same days of
    this table. ``gathered`` is as in :func:`write_by_day`.
    """
    spark = df.sparkSession
    folders = [f"{path.rstrip('/')}/{DAY}={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days]
    before = {folder: _file_names(spark, folder) for folder in folders}
    rows = df.withColumn(DAY, day)
    ((rows if gathered else rows.hint("rebalance", DAY)).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).save(path))
    # File names are never used twice, so a day that still has its old ones got no rows.
    emptied = [folder for folder, names in before.items() if names and _file_names(spark, folder) == names]
    nothing = spark.createDataFrame([], df.schema)
    run_concurrently(*[lambda p=p: write_table(nothing, p, fmt) for p in emptied])


def stored_format(spark: SparkSession, path: str) -> str:
    """Format of a table's data files by their first bytes: ``parquet``, ``orc``, or ``unknown``."""
    fs, p = _fs(spark, path)
    files = fs.listFiles(p, True)
    found = set()
    while files.hasNext():
        file = files.next()
        if file.getPath().getName()[0] not in "._":
            stream = fs.open(file.getPath())
            try:
                start = bytes(stream.read() & 0xFF for _ in range(min(4, file.getLen())))
            finally:
                stream.close()
            found.add("parquet" if start == b"PAR1" else "orc" if start[:3] == b"ORC" else "unknown")
    return found.pop() if len(found) == 1 else "unknown"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a stage marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON state file, replacing any earlier one."""
    write_text(spark, path, json.dumps(payload, sort_keys=True))


def read_json_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON state file, or None when it is missing or unreadable."""
    text = read_text(spark, path)
    if not text:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def run_concurrently(*jobs: Callable[[], object]) -> list:
    """Run independent Spark actions from separate threads and wait for all.

    Spark schedules jobs submitted from different threads side by side, so
    independent writes share the cluster instead of queueing. The first
    failure is raised after every job has finished.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
