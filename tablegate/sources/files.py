"""Reading raw files: stored schema, lineage stamps and per-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INGEST_TIMESTAMP = "ingest_timestamp"
SOURCE_FILE = "source_file"
LINEAGE_COLUMNS = (INGEST_TIMESTAMP, SOURCE_FILE)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan Parquet with the schema stored in its footer (or a declared one)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def with_lineage(df: DataFrame) -> DataFrame:
    """Append ``ingest_timestamp`` and ``source_file`` to a file scan.

    ``ingest_timestamp`` is ``current_timestamp()``, which Spark fixes once per
    query, so every row of a run gets the same value. ``source_file`` is the
    URI of the file each row came from, taken from the scan's hidden
    ``_metadata`` column; it must be applied directly on a file scan.
    """
    return df.withColumns({
        INGEST_TIMESTAMP: F.current_timestamp(),
        SOURCE_FILE: F.col("_metadata.file_path"),
    })


def read_with_lineage(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Raw scan plus lineage columns: the bronze form of a raw file."""
    return with_lineage(read_parquet(spark, path, schema))


def file_statistics(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Name, size on storage and row count of each file under ``paths``.

    The files are listed first, so one without rows is reported with 0. Counts
    come from one distributed aggregate over each scan's ``_metadata`` column;
    no column data is read. Paths that do not exist are skipped.
    Schemas of different paths may differ, since only metadata is selected.
    """
    frames = []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm_path(path)
        if not p.getFileSystem(conf).exists(p):
            continue
        meta = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                F.col("_metadata.file_size").alias("size_bytes")]
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(*meta)
        counts = spark.read.parquet(path).select(meta[0]).groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(listed.join(counts, "file_path", "left")
                      .withColumn("row_count", F.coalesce("row_count", F.lit(0).cast("bigint"))))
    if not frames:
        return spark.createDataFrame([], "file_path string, file_name string, size_bytes bigint, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
