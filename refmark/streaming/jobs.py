"""The referral rules over appended input, with Structured Streaming.

Both jobs read a table folder as an append-only file stream and are safe to
stop and restart: progress lives in a checkpoint folder, and every micro-batch
writes its output to a folder named by its batch id with overwrite, so a batch
replayed after a failure replaces its earlier partial output instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.plans import enrich
from refmark.plans.cleaned import clean, current_leads, current_users, newest_logs
from refmark.plans.rules import with_rule_flags
from refmark.session import prepare_session, shared_dir
from refmark.sources.tables import Catalog, table_path

VERDICT_COLUMNS = ("referral_id", "transaction_id", "is_business_logic_valid")


def stream_path(path: str) -> str:
    """A glob matching the table whether it is one file or a folder of parts."""
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as an append-only stream, with the table's current schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so every micro-batch reuses the result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class FrozenLookups(Catalog):
    """A catalog whose reduced history tables were written once for the whole run.

    A stream-static join re-runs its static side in every micro-batch; writing
    the current member, lead and grant-log rows and the cleaned payments once
    keeps that per-batch cost at a scan of already reduced, typed tables.
    """

    def __init__(self, spark: SparkSession, folder: str, work_dir: str):
        super().__init__(spark, folder, "parquet")
        base = Catalog(spark, folder, "parquet")
        self.users = _materialise(current_users(base), f"{work_dir}/current_users")
        self.leads = _materialise(current_leads(base), f"{work_dir}/current_leads")
        self.logs = _materialise(newest_logs(base), f"{work_dir}/newest_logs")
        self.payments = _materialise(enrich.transactions(base), f"{work_dir}/payments")


def _enrich_stream(refs: DataFrame, lookups: FrozenLookups) -> DataFrame:
    df = clean(refs, "user_referrals")
    df = enrich.join_status(df, lookups)
    df = enrich.join_reward(df, lookups)
    logs = lookups.logs.select(F.col("user_referral_id").alias("_log_key"),
                               F.col("created_at").alias("reward_granted_at"), "is_reward_granted")
    df = enrich.left_lookup(df, logs, "referral_id", "_log_key", spread_by=enrich.SPREAD_BY)
    df = enrich.left_lookup(df, lookups.payments, "transaction_id", "_tx_key", spread_by=enrich.SPREAD_BY)
    users = lookups.users.select(
        F.col("user_id").alias("_user_key"),
        F.col("name").alias("referrer_name"),
        F.col("phone_number").alias("referrer_phone_number"),
        F.col("homeclub").alias("referrer_homeclub"),
        F.col("timezone_homeclub").alias("timezone_referrer"),
        F.col("membership_expired_date").alias("referrer_membership_expired"),
        F.col("is_deleted").alias("referrer_is_deleted"),
    )
    df = enrich.left_lookup(df, users, "referrer_id", "_user_key", spread_by=enrich.SPREAD_BY)
    leads = lookups.leads.select(F.col("lead_id").alias("_lead_key"),
                                 F.col("source_category").alias("lead_source_category"),
                                 F.col("timezone_location").alias("timezone_lead"))
    df = enrich.left_lookup(df, leads, "referee_id", "_lead_key", spread_by=enrich.SPREAD_BY)
    df = df.withColumn("referral_source_category", enrich.source_category())
    return with_rule_flags(enrich.with_local_times(df))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run_verdict_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append verdict rows for every referral file that has arrived, then stop.

    Lookups are the tables of ``folder`` as they are when the run starts.
    Running again with the same ``out_dir`` and ``checkpoint_dir`` picks up
    only files not yet processed.
    """
    prepare_session(spark)
    lookups = FrozenLookups(spark, folder, f"{checkpoint_dir.rstrip('/')}/lookups")
    refs = read_stream(spark, table_path(folder, "user_referrals"), max_files_per_trigger)
    verdicts = _enrich_stream(refs, lookups).select(*VERDICT_COLUMNS)
    query = (
        verdicts.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All verdict rows written so far."""
    return spark.read.parquet(out_dir).select(*VERDICT_COLUMNS)


def referral_verdict_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of referrals read as a stream, once every file has arrived."""
    work = shared_dir(spark, "verdict-stream")
    run_verdict_stream(spark, folder, f"{work}/verdicts", f"{work}/checkpoint")
    return read_verdicts(spark, f"{work}/verdicts")


LOG_STATE_COLUMNS = ("user_referral_id", "id", "created_at", "is_reward_granted")


def _newest_struct() -> F.Column:
    return F.max(F.struct("created_at", "id", "is_reward_granted")).alias("_newest")


def run_log_state_stream(
    spark: SparkSession,
    log_path: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep each referral's newest grant-log row current as log files arrive.

    A streaming aggregation holds the newest row per referral in Spark's state
    store (no watermark, so late rows always count) and emits the referrals
    each micro-batch changed. Those rows are written under ``state_dir``, one
    folder per batch; ``read_log_state`` reduces them to one row per referral.
    Taking the newest row is idempotent, so exact repeats change nothing.
    """
    prepare_session(spark)
    logs = clean(read_stream(spark, log_path, max_files_per_trigger), "user_referral_logs")
    newest = logs.groupBy("user_referral_id").agg(_newest_struct()).select(
        "user_referral_id", "_newest.id", "_newest.created_at", "_newest.is_reward_granted"
    )
    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(_write_batch(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: one row per referral, its newest grant-log row."""
    changes = spark.read.parquet(state_dir)
    return changes.groupBy("user_referral_id").agg(_newest_struct()).select(
        "user_referral_id", "_newest.id", "_newest.created_at", "_newest.is_reward_granted"
    )


def compact_log_state(spark: SparkSession, state_dir: str, table_dir: str) -> DataFrame:
    """Write the state as a table with exactly one row per ``user_referral_id``.

    Rows are hash-partitioned by the key before writing, so each key's row
    sits in exactly one output file.
    """
    keyed = read_log_state(spark, state_dir)
    keyed.repartition(F.col("user_referral_id")).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def referral_logs_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's newest grant-log state after the whole log arrived as a stream."""
    work = shared_dir(spark, "log-state")
    run_log_state_stream(spark, table_path(folder, "user_referral_logs"), f"{work}/state", f"{work}/checkpoint")
    return compact_log_state(spark, f"{work}/state", f"{work}/latest")
