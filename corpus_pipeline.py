"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
stored and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import importance, line_dedup, mixing, near_dup, packing
from fundscope.llm.common import read_corpus, stage
from fundscope.llm.tokens import default_tokenizer


def those_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``; rows with a NULL id go by the NULL row there."""
    ids = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble texts labelled good and harmless."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_corpus(spark, folder, "labels").select("doc_id", good.alias("good"))
    return those_of(docs, importance.resample(docs, labels).where("kept"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete lines that repeat earlier text, and documents of which nothing is left."""
    cleaned = line_dedup.delete_repeats(docs).where("removed_lines = 0 or length(trim(text)) > 0")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return those_of(docs, near_dup.near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target share."""
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_kept")).agg(F.max("copies").alias("_copies"))
    each = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_kept"))).withColumn("_copy", each).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2048 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("lines", delete_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
