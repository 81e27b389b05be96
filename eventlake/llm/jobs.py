"""Corpus jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as Parquet, applies one operator to the whole table,
and returns a row per document or page with counts and digests of what it found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    quality_rules,
    repeated_passages,
    secret_scan,
    sentencepiece_codec,
    token_files,
    toxic_spans,
    warc_records,
)

END_OF_TEXT = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat in the corpus, and how many lines it lost."""
    documents = table(spark, tables_dir, "documents")
    before = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    return line_dedup.drop_repeated_lines(documents.select("doc_id", "text", before.alias("n_lines")))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text counts, and whether the learned quality rules keep it."""
    documents = table(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_labels(documents, table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(documents, rules)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of pieces, and digests of their ids and of the text they decode to."""
    model_file = tokenizer_path("piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(table(spark, tables_dir, "documents"), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the token files, with its number of ids and their checksum, read back from them."""
    documents = table(spark, tables_dir, "documents")
    shards = token_files.write_token_files(documents, tokenizer_path("word_bpe_49k.json"), END_OF_TEXT)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learned from the documents that are not held out."""
    documents = table(spark, tables_dir, "documents")
    model = language_id.learn_filter(documents.where(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts by kind, and their spans as kind:start:end."""
    found = secret_scan.scan_documents(table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "checked")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words that also stand in benchmark items, and which items those are."""
    documents, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return decontamination.find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's WARC record, read back: payload length and digest, record type, and what a revisit refers to."""
    chunks = warc_records.archive_pages(spark, table(spark, tables_dir, "pages"))
    return chunks.where("is_last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and offending spans, learned from labels that are not held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxic_spans.learn_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxic_spans.score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "offending",
    )


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links in it."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents")).drop("text_hash", "is_first")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, how many of them stand in passages that occur elsewhere, and a digest of the rest."""
    found = repeated_passages.cut_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
