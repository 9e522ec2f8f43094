"""Reading the programme's tables and writing results.

Each input table is one Parquet file or folder (or one CSV file or folder)
named after the table inside an input folder. Reads never infer types: the
jobs clean and cast text themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.errors import AnalysisException

# The seven inputs of the referral programme, in the order they are profiled.
TABLE_NAMES = (
    "lead_log",
    "paid_transactions",
    "referral_rewards",
    "user_logs",
    "user_referral_logs",
    "user_referral_statuses",
    "user_referrals",
)

POSITION = "_pos"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def storage_position(fmt: str = "parquet") -> Column:
    """Where a row is stored: file path, then its place inside the file.

    Ordering by this struct gives storage order: files by name, then rows in
    file order. Parquet exposes the exact row index; CSV scans do not, so the
    split start and a per-split increasing id stand in for it.
    """
    if fmt == "parquet":
        return F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    # Within a split rows are read in order, and the id's low 33 bits count them.
    # A row takes a byte at least, so the split's first byte plus the row's count
    # stays below the next split's first byte. (A task reads other splits besides
    # only when they are the last of their files.)
    in_task = F.monotonically_increasing_id() % F.lit(1 << 33)
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") + in_task).alias("row"),
    )


# Set to true where CSV values hold quoted line breaks. Such files can't be split,
# so each is then read by one task.
CSV_LINE_BREAKS_KEY = "spark.refmark.csv.lineBreaksInValues"


def read_csv(spark: SparkSession, path: str, line_breaks: bool = False, schema: str | None = None) -> DataFrame:
    """CSV with a header, as text or under ``schema``; ``line_breaks`` allows them inside quoted values."""
    reader = spark.read.options(header=True, escape='"', inferSchema=False, multiLine=line_breaks)
    if line_breaks:
        reader = reader.option("lineSep", "\n")
    return (reader.schema(schema) if schema else reader).csv(path)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """One table as stored, optionally with its storage position as ``_pos``."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        breaks = spark.conf.get(CSV_LINE_BREAKS_KEY, "false").lower() == "true"
        df = read_csv(spark, path, line_breaks=breaks)
    else:
        raise ValueError(f"unsupported input format: {fmt}")
    if with_position:
        df = df.withColumn(POSITION, storage_position(fmt))
    return df


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


class Catalog:
    """The named input tables of one folder.

    A table ``name`` is ``name.parquet`` or, failing that, ``name.csv`` (a
    file or a folder of parts); ``fmt`` can pin one format. DataFrames are
    created lazily and reused, so every job plans against the same scans.
    """

    FORMATS = ("parquet", "csv")

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "auto"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[tuple[str, bool], DataFrame] = {}
        self._formats: dict[str, str] = {}
        self._fits: dict[tuple[str, int], bool] = {}

    def format_of(self, name: str) -> str:
        """The format table ``name`` is stored in; raises when it is absent."""
        if name not in self._formats:
            candidates = self.FORMATS if self.fmt == "auto" else (self.fmt,)
            last = None
            for fmt in candidates:
                try:
                    self._cache[(name, False)] = read_raw(self.spark, table_path(self.folder, name, fmt), fmt)
                    self._formats[name] = fmt
                    break
                except AnalysisException as err:
                    if not _is_missing_path(err):
                        raise
                    last = err
            else:
                raise last
        return self._formats[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name, self.format_of(name))

    def raw(self, name: str, with_position: bool = False) -> DataFrame:
        key = (name, with_position)
        if key not in self._cache:
            fmt = self.format_of(name)
            if key not in self._cache:
                self._cache[key] = read_raw(self.spark, self.path(name), fmt, with_position)
        return self._cache[key]

    def exists(self, name: str) -> bool:
        try:
            self.format_of(name)
            return True
        except AnalysisException as err:
            if _is_missing_path(err):
                return False
            raise

    def present(self, names=TABLE_NAMES) -> list[str]:
        return [n for n in names if self.exists(n)]

    def within_rows(self, names, max_rows: int) -> dict[str, bool]:
        """Whether each table has at most ``max_rows`` rows, checked in one Spark job.

        Each table contributes at most ``max_rows + 1`` rows to the check, so
        its cost is bounded whatever the table's size. Results are kept for the
        life of the catalog.
        """
        wanted = [n for n in names if (n, max_rows) not in self._fits]
        if wanted:
            parts = [self.raw(n).limit(max_rows + 1).select(F.lit(n).alias("t")) for n in wanted]
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            counts = union.agg(*[F.count_if(F.col("t") == n).alias(f"c{i}") for i, n in enumerate(wanted)]).first()
            for i, n in enumerate(wanted):
                self._fits[(n, max_rows)] = counts[f"c{i}"] <= max_rows
        return {n: self._fits[(n, max_rows)] for n in names}


CSV_PART_ROWS = 1_000_000


def _csv_ready(df: DataFrame) -> DataFrame:
    """Render booleans as ``True``/``False``, as the report's readers expect."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            c = F.initcap(c.cast("string")).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, quote_all: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; nulls are blank.

    ``single_file`` writes one ordered part and is meant for small results such
    as a profile; large results are written as a folder of parts in parallel.
    ``quote_all`` quotes every value, which keeps line breaks of any kind. Parts
    are kept small enough for one task each to read them back.
    """
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .options(header=True, escape='"', quoteAll=quote_all, maxRecordsPerFile=CSV_PART_ROWS, ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False, emptyValue="")
        .csv(path))
