"""Structured Streaming over raw trip files landing in a folder.

Every streaming job here reads with a declared schema, keeps its progress
in a checkpoint folder (so a restart resumes exactly where the last
committed batch ended) and writes through an exactly-once sink: Spark's
file sink with its metadata log, or ``foreachBatch`` with an idempotent
write. Jobs run with ``availableNow`` triggers, which process everything
that has landed in bounded batches and then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.sources.files import with_lineage


def table_folder(spark: SparkSession, folder: str, glob: str | None) -> tuple[str, str | None]:
    """Where to read: ``folder`` and ``glob``, or the folder that ``glob`` names if a table is kept as part files."""
    if glob:
        where = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
        files = where.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(where) and files.getFileStatus(where).isDirectory():
            return where.toString(), None
    return folder, glob


def landed_schema(spark: SparkSession, folder: str, glob: str) -> StructType:
    """The schema in the footer of a file that has landed."""
    folder, names = table_folder(spark, folder, glob)
    return spark.read.option("pathGlobFilter", names or "*").parquet(folder).schema


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None, lineage: bool = True) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``) as a stream."""
    folder, glob = table_folder(spark, folder, glob)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return with_lineage(stream) if lineage else stream


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def _start(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery | None:
    """Start ``writer``; drain and wait under ``availableNow``, else return the running query."""
    if trigger is None:
        writer = writer.trigger(availableNow=True)
        run_to_end(writer.start(path) if path else writer.start())
        return None
    writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def append_files(df: DataFrame, path: str, checkpoint: str, name: str,
                 max_records_per_file: int | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(name))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return _start(writer, trigger, path)


def for_each_batch(df: DataFrame, fn, checkpoint: str, name: str, mode: str = "append",
                   trigger: dict | None = None) -> StreamingQuery | None:
    """Hand every micro-batch to ``fn(batch_df, batch_id)``; ``fn`` must be idempotent per batch id."""
    writer = (df.writeStream.outputMode(mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint).queryName(name))
    return _start(writer, trigger)
