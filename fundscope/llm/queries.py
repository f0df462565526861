"""The jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import (
    decontaminate,
    exact_dedup,
    fingerprints,
    importance,
    line_dedup,
    mixing,
    near_dup,
    packing,
    scoring,
    token_files,
    vector_codes,
    web_text,
)
from fundscope.llm.common import read_corpus, scratch_path, stage
from fundscope.llm.tokens import default_tokenizer


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources weighted 5, 2, 1 and repeating."""
    mixed = mixing.mix(read_corpus(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens."""
    pieces = packing.pack(read_corpus(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.compare_with_edits(read_corpus(spark, folder, "documents"))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens as searchable shards, read them back and index the documents."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read_corpus(spark, folder, "documents"), path, default_tokenizer())
    return token_files.token_index(spark, path)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = scoring.score_texts(read_corpus(spark, folder, "documents"), held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that are equal but for white space."""
    return exact_dedup.mark_copies(read_corpus(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_dup.near_duplicates(read_corpus(spark, folder, "documents"))


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for a target of good, harmless texts, and whether it was drawn."""
    labels = read_corpus(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return importance.resample(read_corpus(spark, folder, "documents"), labels.select("doc_id", good.alias("good")))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier text."""
    cleaned = line_dedup.delete_repeats(read_corpus(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return web_text.main_text(read_corpus(spark, folder, "pages"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items that hold them."""
    found = decontaminate.find_passages(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as one byte per part, with its error and the error of its label."""
    codes, books = vector_codes.compress(read_corpus(spark, folder, "embeddings"))
    coded = vector_codes.with_label_error(stage(codes, "codes"))
    digest = F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)
