"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, is written as Parquet and read
again. Until the last one they keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import decontamination, jobs, languages, near_duplicates, packing, quality
from martlake.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, judges good."""
    model = quality.learn_quality(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_of(F.col("text"), model) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified as one that the documents are labelled with.

    Every text gets the language of the spans that hold most of its letters.
    One without letters has no language and goes. As the nearest language is
    named for any other text, it also goes when its spans fit their languages
    clearly worse than nearly all labelled texts do: a letter is e times less
    likely than in the worst thousandth of them. Where no document is
    labelled there is nothing to judge by, and all stay.
    """
    model = languages.learn_languages(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs
    found = languages.language_of(F.col("text"), model)
    worst = docs.filter(F.col("lang").isNotNull()).select(found["fit"].alias("fit")).agg(F.percentile_approx("fit", 0.001, 100_000)).first()[0]
    return docs.filter(found["lang"].isin(*model.languages) & (found["fit"] >= F.lit(worst).cast("double") - 1.0))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the first as stored, of each group with 80 % of their 5-word shingles in common.

    Rows are told apart by their place, not by ``doc_id``: of a row that is
    repeated one stays, and different texts with the same id, or with none,
    are different documents. Texts without words stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    groups = near_duplicates.near_duplicate_groups(rows, shingle_words=5, percent=80, band_rows=4, key="_row")
    copies = groups.filter(F.col("_row") != F.col("component_id")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    blocks = decontamination.item_blocks(jobs.table(spark, sf_dir, "benchmark"), window=10)
    return docs.filter(F.size(decontamination.find_overlaps(F.col("text"), blocks)["items"]) == 0)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, jobs.token_ranks(), 2048)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one makes."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
