"""Prepares a document corpus for training, in stages.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame; it works on
all that the stage before kept. ``run`` writes each stage's result as Parquet and
reads it back for the next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import drop_contaminated
from eventlake.llm.jaccard_join import keep_one_of_each
from eventlake.llm.jobs import table, tokenizer_path
from eventlake.llm.line_dedup import drop_repeated_lines
from eventlake.llm.quality_rules import keep_good_documents, learn_from_labels
from eventlake.llm.sentencepiece_codec import encode_documents
from eventlake.llm.stored import stored


def keep_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return keep_good_documents(documents, learn_from_labels(documents, table(spark, tables_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Each repeated line left in one document only; documents that lose all their words this way are dropped."""
    had_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    cut = drop_repeated_lines(documents.withColumn("_had_words", had_words))
    return cut.where(~F.col("_had_words") | F.col("text").rlike(r"\S")).drop("_had_words")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(documents, table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, with the text that they decode to."""
    return encode_documents(documents, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one made."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
