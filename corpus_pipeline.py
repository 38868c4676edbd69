"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before has kept.  Every stage
but the last returns the columns of the documents table; the last returns the
pieces of the packed sequences.  ``run`` writes each stage's result under the
session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.llm.mixing import mix_sources
from vaultspark.llm.neardup import near_duplicates
from vaultspark.llm.packing import pack_documents
from vaultspark.llm.passages import remove_passages, repeated_passages
from vaultspark.llm.quality import score_quality, train_quality
from vaultspark.llm.queries import GOOD_SCORE
from vaultspark.llm.scratch import stored
from vaultspark.llm.tokens import default_vocabulary
from vaultspark.sources.feed import read_table


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that a verdict keeps, with those without an id."""
    rejected = verdicts.where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def _with_position(docs: DataFrame) -> DataFrame:
    """Ids and texts of a stored table with each row's position, by the number of its file and its place in there."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    in_order = Window.orderBy(F.length("file"), "file")  # one row per file
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select("file", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(files), "file").select("doc_id", "text", (F.col("before") + F.col("row")).alias("position"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return _kept(docs, score_quality(docs, net).select("doc_id", (F.col("score") >= GOOD_SCORE).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return _kept(docs, near_duplicates(docs, 80))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the long passages that an earlier one has too."""
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that mixes the sources by their target weights."""
    return (mix_sources(docs).repartitionByRange("mix_slot", "mix_start")
            .sortWithinPartitions("mix_slot", "mix_start").select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 1,024 tokens that hold all documents, in the order in which these are stored."""
    return pack_documents(_with_position(docs), default_vocabulary(), 1024, order_column="position")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
