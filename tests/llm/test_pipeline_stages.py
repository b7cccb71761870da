"""Each stage of the corpus pipeline on a few documents."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = "the boats came back at noon and the harbour filled with people who had waited since the early morning for news of the storm"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts], SCHEMA)


def ids(df):
    return sorted(row["doc_id"] for row in df.collect())


def test_quality_stage_keeps_what_labels_call_good(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = set(ids(kept))
    right = [(doc_id in kept) == bool(quality) for doc_id, quality in labels.items() if quality is not None]
    assert sum(right) >= 0.9 * len(right)


def test_copies_stage_keeps_one_of_each_group(spark, tables):
    near = STORY + " and then went home"
    docs = documents(spark, [(3, STORY), (1, near), (2, STORY.upper()), (5, "another text altogether"), (6, None), (7, "")])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [1, 5, 6, 7]


def test_leaks_stage_drops_benchmark_passages(spark, tables):
    item = max((r["text"] for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()), key=len)
    docs = documents(spark, [(1, f"{STORY} {item} {STORY}"), (2, STORY), (3, None)])
    kept = corpus_pipeline.drop_leaks(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [2, 3]


def test_tokens_stage_decodes_to_the_text(spark, tables):
    rows = corpus_pipeline.to_tokens(spark, documents(spark, [(1, STORY), (2, "né à 5 h\n漢字 😀"), (3, None)]), tables).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {1: STORY, 2: "né à 5 h\n漢字 😀", 3: ""}
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in rows)
