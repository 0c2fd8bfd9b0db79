"""Recognition of licence texts by the digest of their canonical form.

A text and every known licence are brought to one canonical form: lower case,
copyright lines left out, equivalent spellings made equal, and everything but
letters and digits reduced to single spaces. Equal forms have equal digests,
so a hash join of entire texts with the known digests finds them. Two kinds
of entire text are looked up for each document: the document itself, and each
of its lines, which is how notices are put into other texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.license_texts import LICENSE_TEXTS

#: Spellings that licence texts use for the same word; the first becomes the second.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "labour": "labor",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "https": "http",
}

# Wrapped licence texts have lines that start with "copyright notice" and the like; those stay.
_COPYRIGHT_IN_TEXT = (
    r"(?:also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|license|notices?|on|or|owners?|ownership"
    r"|patent|permission|resulting|statement|treaty)\b"
)
# So do clauses numbered (c).
_CLAUSE = r"(?:you must\b|(?-i:\p{Ll}))"
_COPYRIGHT_LINE = (
    rf"(?im)^[^\p{{L}}\p{{N}}\n]*(?:copyright\b(?!\W+{_COPYRIGHT_IN_TEXT})|\(c\)(?!\s+{_CLAUSE})|©|all rights reserved\b)[^\n]*$"
)
# The one place where a standard text names the owner.
_NAMED_OWNER = r" neither the names? of .{1,200}? nor the names of "
_OTHER = r"[^\p{L}\p{N}]+"


def canonical(text: Column) -> Column:
    """The canonical form, padded with one space on each side; a single space when no word is left."""
    words = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, " "), _OTHER, " ")
    form = F.concat(F.lit(" "), F.trim(F.lower(words)), F.lit(" "))
    form = F.regexp_replace(form, _NAMED_OWNER, " neither the name of the copyright owner nor the names of ")
    for spelling, same_as in SPELLINGS.items():
        form = F.replace(form, F.lit(f" {spelling} "), F.lit(f" {same_as} "))
    return form


def digest(form: Column) -> Column:
    """SHA-256 of a canonical form; NULL when it has no word, so that empty texts match nothing."""
    return F.when(F.length(F.trim(form)) > 0, F.sha2(form.cast("binary"), 256))


def _first_word(text: Column) -> Column:
    """The first word outside copyright lines; empty when there is none."""
    return F.lower(F.regexp_extract(F.regexp_replace(text, _COPYRIGHT_LINE, " "), r"[\p{L}\p{N}]+", 0))


def known_digests(spark: SparkSession, texts: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``license``, ``digest`` and ``starts`` of each known text. ``texts`` maps an identifier to its texts.

    ``starts`` lists the words that a text with this digest can start with,
    which differ where the first word has several spellings.
    """
    rows = [(name, text) for name, all_texts in (texts or LICENSE_TEXTS).items() for text in all_texts]
    form = canonical(F.col("text"))
    first = F.split(F.trim(form), " ")[0]
    starts = [first] + [
        F.when(first == same_as.split()[0], F.lit(spelling.split()[0])) for spelling, same_as in SPELLINGS.items()
    ]
    known = spark.createDataFrame(rows, "license string, text string").select(
        "license", digest(form).alias("digest"), F.array_compact(F.array_distinct(F.array(*starts))).alias("starts")
    )
    return known.groupBy("digest").agg(F.min("license").alias("license"), F.first("starts").alias("starts"))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``license`` of a document that is a licence text as a whole, ``notices`` found among its lines.

    ``license`` is NULL and ``notices`` empty where nothing matches, as for
    NULL and empty texts. ``notices`` are distinct and sorted. Rows that share
    a key get the findings of all of them. Texts that start with a word no
    known text starts with are set aside before the costlier steps. ``known``
    (one row per licence text) is broadcast: it is a curated list whose size
    does not depend on the documents.
    """
    starts = F.broadcast(known.select(F.explode("starts").alias("_start")).distinct())
    digests = F.broadcast(known.select(F.col("digest").alias("_digest"), F.col("license").alias("_license")))
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    parts = rows.select("_key", F.posexplode(F.concat(F.array("_text"), F.split("_text", "\n"))).alias("_part", "_text"))
    found = (
        parts.withColumn("_start", _first_word(F.col("_text")))
        .join(starts, "_start", "left_semi")
        # Never NULL: Spark would else test for NULLs, and so digest every line, before the semi-join.
        .withColumn("_digest", F.coalesce(digest(canonical(F.col("_text"))), F.lit("")))
        .join(digests, "_digest")
        .groupBy(F.col("_key").alias("_of"))
        .agg(
            F.min(F.when(F.col("_part") == 0, F.col("_license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(F.col("_part") > 0, F.col("_license")))).alias("notices"),
        )
    )
    return rows.join(found, F.col("_key").eqNullSafe(F.col("_of")), "left").select(
        F.col("_key").alias(key), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
