"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept. ``run`` applies them in order and
keeps each stage's result as a table in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.language_id import fit, identify
from refmark.llm.mixing import mix_documents
from refmark.llm.near_duplicates import near_duplicates
from refmark.llm.packing import pack_documents
from refmark.llm.staging import beside, kept, read_table
from refmark.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or too far from every language they could be in."""
    return identify(docs, fit(docs)).where("not rejected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat an id or have none are told apart by their texts, and of
    those with the same id and text one stays.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    alone = F.col("_rows").isNull() & F.col("doc_id").isNotNull()
    own = F.when(alone, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    keyed = docs.join(beside(repeated), "doc_id", "left").withColumn("_own", own)
    groups = near_duplicates(keyed, width=5, id_col="_own").groupBy("_own").agg(F.count(F.lit(1)).alias("rows"), F.first("kept").alias("kept"))
    groups = kept(groups)
    once = keyed.join(beside(groups.where("not kept or rows > 1")), "_own", "left_anti")
    again = keyed.join(beside(groups.where("kept and rows > 1")), "_own", "left_semi").dropDuplicates(["_own"])
    return once.select(*docs.columns).union(again.select(*docs.columns))


def to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose nine tenths of the words so that domains and languages meet their weights."""
    return mix_documents(docs, share=0.9, epochs=1).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize, cut and pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("mixing to target weights", to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = shared_dir(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
