"""Session settings and intermediate tables the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refmark.session import shared_dir

# Bounds on what a Python worker holds at once; a text larger than the byte
# bound travels in a batch of its own.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Bound the Arrow batches handed to Python by bytes as well as by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder all executors share.

    Later steps read the same rows in the same partitions even after executors
    are lost. Spark removes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table in the shared folder and read back.

    For steps that repeat: a checkpoint remembers how its rows are partitioned
    under every name they had, which doubles with each round of joins until
    planning outgrows the driver; a table starts afresh.
    """
    path = shared_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few numbers or short names each that may be broadcast.
FEW_ROWS = 1_000_000


def beside(rows: DataFrame) -> DataFrame:
    """``rows`` kept, as the side of a join to broadcast if they are few, or else to shuffle."""
    rows = kept(rows)
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


# Rows of one partition that form a block; no task orders more rows than that.
BLOCK_BITS = 16


def with_position(df: DataFrame, name: str = "_position") -> DataFrame:
    """Number the rows of a table that ``kept`` returned, in partition order."""
    return df.withColumn(name, F.monotonically_increasing_id())


def block_of(position: str = "_position") -> Column:
    return F.shiftright(F.col(position), BLOCK_BITS)


def totals_before(
    df: DataFrame,
    totals: dict[str, Column],
    order: str,
    block: Column,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Add, for each name in ``totals``, the sum over the rows before this one.

    Earlier means smaller in ``order`` among the rows with the same ``keys``
    (which must not be null). ``block`` must never fall as ``order`` rises.
    Each block is summed where it lies, the running sums over blocks come from
    one small row per block, and only a single block's rows are ever ordered
    in one task, however many rows share a key.
    """
    marked = df.withColumns({"_block": block} | {f"_of_{name}": value for name, value in totals.items()})
    by = [*keys, "_block"]
    per_block = marked.groupBy(*by).agg(*[F.sum(f"_of_{name}").alias(f"_in_{name}") for name in totals])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *by, *[F.coalesce(F.sum(f"_in_{name}").over(earlier), F.lit(0)).alias(f"_to_{name}") for name in totals]
    )
    within = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        marked.join(offsets, by)
        .withColumns({
            name: F.col(f"_to_{name}") + F.coalesce(F.sum(f"_of_{name}").over(within), F.lit(0)) for name in totals
        })
        .drop("_block", *[f"_of_{name}" for name in totals], *[f"_to_{name}" for name in totals])
    )
