"""Deal a table into contiguous shards of equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.staging import block_of, kept, read_table, totals_before, with_position


def shard_by_bytes(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its shard).

    Rows keep the order they are stored in. Each partition's bytes are totalled
    in place; running sums over those totals give every row the bytes before
    it, and the order is cut wherever another equal share is full. A row goes
    to the shard its middle byte falls in, so a shard is off its share by at
    most half a row at either end. Select the columns to carry before calling:
    the rows are kept once and read again.

    Null sizes count as 0. Repeated rows are placed one by one. An empty table
    gives an empty result.
    """
    placed = with_position(kept(rows.withColumn("_size", F.coalesce(size, F.lit(0)).cast("long"))))
    total = placed.agg(F.sum("_size")).first()[0] or 1
    run = totals_before(placed, {"_bytes": F.col("_size"), "_row": F.lit(1)}, "_position", block_of())
    middle = (F.col("_bytes") + F.col("_size") / 2) / F.lit(total / shards)
    cut = run.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    starts = cut.groupBy("shard").agg(F.min("_row").alias("_start"))  # one row per shard
    return (
        cut.join(F.broadcast(starts), "shard")
        .withColumn("slot", F.col("_row") - F.col("_start"))
        .drop("_size", "_position", "_bytes", "_row", "_start")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, with a checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_bytes(docs, F.col("size"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
