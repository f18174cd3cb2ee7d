"""Corpus jobs over a tables folder, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm import (fill_in_middle, filter_audit, html_text, jaccard, licenses, line_dedup,
                            mixing, nearest, packing, quality, substrings, token_counts, token_files)
from enrichflow.llm.words import words_of
from enrichflow.plans.io import read_table
from enrichflow.session import new_work_dir

#: Name of the byte-level tokenizer in the folder of tokenizers.
TOKENIZER = "byte_bpe_50k.json"
#: One vector in so many is a query of the neighbour search.
QUERY_EVERY = 20
#: Tokens above which a document exceeds a training context.
TOKEN_LIMIT = 512


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.link_documents(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = quality.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in quality.COUNTS],
                         "quality.base_failed", "quality.kept")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_path())
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.plan_mix(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from the token files written for the whole corpus."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                          tokenizer_path(), new_work_dir(spark, "token_files"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def fill_in_middle_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut into a fill-in-the-middle sample, with digests of both texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle.with_middle_last(docs)
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five usual filters remove from each source, in every order they could run in.

    A: short texts, B: repetitive words, C: many capitals, D: symbols, E: copies.
    """
    text = F.coalesce("text", F.lit(""))
    words = words_of(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    filters = {"A": F.size(words) < 200,
               "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
               "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}
    judged = filter_audit.judge(read_table(spark, tables_dir, "documents"),
                                read_table(spark, tables_dir, "labels"), filters,
                                F.coalesce("source", F.lit("")), "E")
    return filter_audit.audit_orders(judged, [*filters, "E"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
