"""Jobs over a folder of corpus tables, each a function of (spark, folder).

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label) as Parquet. Models learn from a part of the
documents that a hash of their id picks; the rest is marked ``held_out`` and
shows how well the models do on texts they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    language_model,
    languages,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    similar_vectors,
    vector_codes,
    warc,
)

RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a row's id falls in."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_ranks(folder: str | None = None) -> bytes:
    """The tokenizer's rank file, from ``folder`` or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are licence texts, and which carry licence notices."""
    return licenses.scan_licenses(table(spark, folder, "documents"), licenses.known_digests(spark))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), token_ranks(), 2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = languages.learn_languages(docs.filter(~held_out), "text", "lang", "doc_id")
    found = languages.language_of(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 85 % of their 3-word shingles in common, and the one of each group to keep."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), 3, 85, 5)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = quality.learn_quality(docs.filter(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A stable shard, of 24, for every document, and its shard once there are 25."""
    placed = sharding.place_rows(table(spark, folder, "documents"), sharding.even_tree(24), sharding.even_tree(25))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    blocks = decontamination.item_blocks(table(spark, folder, "benchmark"), window=10)
    found = table(spark, folder, "documents").select(
        "doc_id", decontamination.find_overlaps(F.col("text"), blocks).alias("found")
    )
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        decontamination.overlap_digest(F.col("found.items")).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    pages = table(spark, folder, "pages")
    index = warc.write_archives(pages)
    records = warc.read_records(spark, index, pages.schema["page_id"].dataType.simpleString())
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike documents are by them."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a word model of the corpus."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 10) == 0
    scores = language_model.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one of each group to keep."""
    groups = similar_vectors.similar_vectors(table(spark, folder, "embeddings"), 0.95)
    return groups.select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, and how much that loses."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))
