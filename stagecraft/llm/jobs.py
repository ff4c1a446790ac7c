"""The operators applied to tables on disk: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
Jobs whose input needs preparing take a DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import (
    decontaminate,
    embeddings,
    licenses,
    line_dedup,
    near_dedup,
    ngram_lm,
    pieces,
    quality,
    toxicity,
    url_rules,
    warc,
)
from stagecraft.llm.tables import new_path, read

TRAINING_DOCUMENTS = 8_000  # most documents a classifier learns from
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a quarter of the ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_documents(spark: SparkSession, tables_dir: str, label: str, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(text, label)`` of at most ``most`` labelled documents, spread evenly, none of them held out.

    An id with several labels takes the highest.
    """
    labels = read(spark, tables_dir, "labels").where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = labels.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return documents.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(most)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance to be toxic, from a model fitted on the labelled ones."""
    model = toxicity.train(training_documents(spark, tables_dir, "toxic"))
    return _judged(toxicity.scored(read(spark, tables_dir, "documents").select("doc_id", "text"), model), TOXIC_FROM)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, from a model of its lines fitted on the labelled ones."""
    model = quality.train(training_documents(spark, tables_dir, "quality"))
    return _judged(quality.scored(read(spark, tables_dir, "documents").select("doc_id", "text"), model), GOOD_FROM)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' lines that equal or nearly equal an earlier one, with that line."""
    return line_dedup.repeated_lines(read(spark, tables_dir, "documents")).drop("doc_key")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to compressed WARC archives; return what reading them back finds."""
    path = new_path(spark, "archives")
    warc.write_archives(read(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and the length of the text that they decode to."""
    tokens = pieces.encoded(read(spark, tables_dir, "documents"))
    return pieces.decoded(tokens).select("doc_id", "n_tokens", "token_ids", F.length("text").alias("n_chars"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language-model score under the n-gram counts of all documents."""
    return ngram_lm.scored(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with item and place."""
    return decontaminate.leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies by two-word shingles, and the one to keep."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), ngram=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's verdict under ``URL_RULES``."""
    return url_rules.judged(read(spark, tables_dir, "pages"), URL_RULES)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near copies, its group of them, and the one to keep."""
    return embeddings.near_vectors(read(spark, tables_dir, "embeddings"))


def named_licenses(documents: DataFrame) -> DataFrame:
    """The licenses that each document names or is put under, by ``licenses.NAMES`` and ``licenses.NOTICES``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the names alone. ``score`` is that
    of the notice that stands most complete.
    """
    found = licenses.found_notices(documents, licenses.NAMES | licenses.NOTICES)
    base = F.filter("places", lambda p: p["template"].isin(*licenses.NAMES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`named_licenses`, for the table ``documents``."""
    return named_licenses(read(spark, tables_dir, "documents"))
