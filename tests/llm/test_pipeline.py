"""The whole pipeline on a small made-up corpus, with an id missing, repeated rows and no rows at all."""

import corpus_pipeline
from tests.llm.texts import words


def tables(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 4 != 3, False) for i in range(0, 60, 2)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality boolean, toxic boolean").selectExpr("doc_id", "int(quality) quality", "int(toxic) toxic")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_their_columns_and_drop_near_copies(spark, scratch):
    texts = [words(i, 120) for i in range(60)]
    texts[41] = texts[40] + " end"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(None, words(99, 120), "en", "s0", 1), rows[7], (61, None, None, None, None), (62, "", "en", "s1", 0)]
    tables(spark, scratch, rows)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    lines = corpus_pipeline.delete_repeated_lines(spark, docs, scratch)
    shorter = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert lines.columns == docs.columns and None in shorter and len(shorter[41]) < len(texts[41])
    copies = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    ids = [r["doc_id"] for r in copies.collect()]
    assert copies.columns == docs.columns and None in ids and 40 in ids and 41 not in ids
    mixed = corpus_pipeline.mix_sources(spark, copies, scratch)
    assert mixed.columns == docs.columns and not mixed.where("doc_id is null").isEmpty()
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_empty_tables(spark, scratch):
    tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
