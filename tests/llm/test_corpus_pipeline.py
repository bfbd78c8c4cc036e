"""All stages together, and columns of any name that pass through them unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that stages use for columns of their own.
CLASHING = ["Size", "_row", "_member", "_id", "_hash", "_source", "_before", "_slice", "_others", "shard_", "a.b", "part"]


def made_up_texts(count, words=60):
    random.seed(11)
    return [" ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty clean documents, a copy, a near copy, benchmark text, a null and a letterless text, a repeat."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = made_up_texts(41)
    clean, passage = texts[:40], texts[40]
    near = clean[1].rsplit(" ", 1)[0] + " changed"
    texts = clean + [clean[0], near, passage, None, "12 34 ..."]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4 // 3}", i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name in CLASHING:
        documents = documents.withColumn(name, F.concat(F.lit(f"{name}-"), F.col("doc_id")))
    documents.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_leaves_other_columns_alone(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, folder)
        assert result.columns[:len(documents.columns)] == documents.columns, name
        rows = result.collect()
        assert rows and all(row[column] == f"{column}-{row.doc_id}" for row in rows for column in CLASHING), name


def test_the_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} <= set(range(40))
    assert len({r.doc_id for r in rows if r.source == "s1"}) == 10
    assert all(texts[r.doc_id] == r.text and 0 <= r.shard < corpus_pipeline.SHARDS for r in rows)
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
