"""From raw documents to training tokens: five stages, each working on what the one before kept.

Every stage is a function of ``(spark, docs, tables_dir)``. ``docs`` has the columns of the table
``documents``, and so has what every stage but the last returns. ``run`` writes each stage's result
to storage that all executors share, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import decontaminate, jobs, line_dedup, near_dedup, pieces, quality
from stagecraft.llm.tables import read, written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(jobs.training_documents(spark, tables_dir, "quality"))
    return quality.scored(docs, model, score_col="_score").where(F.col("_score") >= jobs.GOOD_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of equal or nearly equal lines; a document with no other lines goes."""
    return line_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Ids may be missing or repeated, so each row gets a number of its own, written to stay the same.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_dedup.near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item.

    Ids may be missing or repeated, so documents are told apart by a hash of id and text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = decontaminate.leaked_items(keyed, read(spark, tables_dir, "benchmark"), id_col="_key")
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document: ``doc_id, n_tokens, token_ids``."""
    return pieces.encoded(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
