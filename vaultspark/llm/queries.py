"""The corpus jobs on a folder of tables: each takes (spark, folder) and returns its whole result.

``folder`` holds documents, labels, embeddings and pages as Parquet.  Folds of
documents by a checksum of their id are kept out of training, so that the
results can be judged on documents the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.credentials import PATTERNS, TAGGED, find_secrets, train_tagger
from vaultspark.llm.extract import extract_text
from vaultspark.llm.language import identify_languages, train_languages
from vaultspark.llm.mixing import mix_sources
from vaultspark.llm.neardup import near_duplicates
from vaultspark.llm.packing import pack_documents
from vaultspark.llm.passages import repeated_passages
from vaultspark.llm.perplexity import quality_rules
from vaultspark.llm.quality import score_quality, train_quality
from vaultspark.llm.tokens import count_tokens, default_vocabulary
from vaultspark.llm.vectors import near_duplicate_vectors
from vaultspark.llm.whitening import whiten
from vaultspark.sources.feed import read_table

#: Documents with a lower score are taken for junk.
GOOD_SCORE = 0.3


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id", "text", held_out.alias("held_out"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, linked and grouped."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.95)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their word shingles, linked and grouped."""
    return near_duplicates(read_table(spark, folder, "documents"), 85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and where it would have to be cut to fit 1,024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), default_vocabulary(), 1024)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and perplexity of every document, and whether they are in order."""
    return quality_rules(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more than their share."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_start")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary(), 1024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(5) == 0
    net = train_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, net, held_out.alias("held_out")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place on the four main components of the distinct ones, with variance one on each."""
    return whiten(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets of every document; ``base_sha256`` stands for the places that fixed patterns find."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, train_tagger(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
