"""Batch and streaming readers for raw feed files.

Parquet files contain (``feed_seq``, ``raw_json``, ``received_at``). Text files contain one JSON
record per line. LF is the only line separator, and blank lines count toward line numbers but yield
no record. A text record is identified by its file and line number and inherits the file's arrival
time: a caller-supplied timestamp, or else the file's modification time. A file that is reloaded
with the same lines keeps its original arrival time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    xxhash64,
)

from footfall.operators.frames import skew_join
from footfall.schema import FEED
from footfall.sources.scratch import Scratch
from footfall.sources.table import Table


def read_feed(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Read records from a file, or recursively from a directory."""
    return _read_records(spark.read, path, text)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    text: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from files as they arrive under a directory, oldest file first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_records(reader, folder, text)


def with_arrival_metadata(lines_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Join each text line to its file's ``received_at`` and ``file_no``, using the file ``name``.

    Files are loaded in ascending ``file_no`` order, followed by unlisted files by time and path.
    """
    lookup_df = arrivals_df.groupBy("name").agg(F.min("received_at"), F.min("file_no"))
    named_df = lines_df.withColumn("name", substring_index("source", "/", -1)).drop(
        "file_no"
    )
    joined_df = skew_join(
        named_df, lookup_df.toDF("name", "listed_at", "file_no"), ["name"], "left"
    )
    enriched_df = joined_df.withColumn(
        "received_at", coalesce("listed_at", "received_at")
    )
    return enriched_df.select(lines_df.columns)


def with_source_metadata(
    feed_df: DataFrame, feed_name: str, known_files: Table, scratch: Scratch
) -> DataFrame:
    """Add each record's ``source``, ``feed_seq`` and ``position`` within the batch.

    New text files are first registered in ``known_files`` with their arrival time.
    """
    if "feed_seq" in feed_df.columns:
        return feed_df.withColumns(
            {"source": lit(feed_name), "position": col("feed_seq")}
        )

    # Each task reads its file split in order, so the line counts of earlier splits give its offset.
    lines_df = scratch.save(feed_df.withColumn("tick", monotonically_increasing_id()))
    splits_df = lines_df.groupBy("source", "split", "received_at", "file_no").agg(
        count("*").alias("lines"),
        F.min("tick").alias("first_tick"),
        F.sum(xxhash64("raw_json").cast("decimal(20,0)")).alias("digest"),
    )
    file_window = Window.partitionBy("source")
    digest = F.sum("digest").over(file_window).cast("string")
    splits_df = scratch.save(splits_df.withColumn("digest", digest))
    files_df = splits_df.select(known_files.schema.names).distinct()
    known_files.append(
        files_df.join(known_files.read(), ["source", "digest"], "left_anti")
    )

    batch_window = Window.orderBy(
        asc_nulls_last("file_no"), "received_at", "source", "split"
    )
    shift = col("lines") + col("first_tick")
    offsets_df = (
        splits_df.drop("received_at")
        .join(known_files.read(), ["source", "digest"])
        .withColumn(
            "file_offset", F.sum("lines").over(file_window.orderBy("split")) - shift + 1
        )
        .withColumn("batch_offset", F.sum("lines").over(batch_window) - shift)
    )
    records_df = lines_df.drop("received_at").filter(col("raw_json").rlike(r"[^ \t\r]"))
    return records_df.join(offsets_df, ["source", "split"]).select(
        "source",
        (col("tick") + col("file_offset")).alias("feed_seq"),
        "raw_json",
        "received_at",
        (col("tick") + col("batch_offset")).alias("position"),
    )


def _read_records(reader, path: str, text: bool) -> DataFrame:
    reader = reader.option("recursiveFileLookup", True)
    if not text:
        return reader.schema(FEED).parquet(path)
    return reader.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("raw_json"),
        col("_metadata.file_modification_time").alias("received_at"),
        lit(None).cast("long").alias("file_no"),
    )
