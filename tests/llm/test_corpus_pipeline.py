"""What each stage of the corpus pipeline keeps. Texts are made up for the tests, and columns clash with the stages' own names."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, lang string, share map<string,int>, doc string, _key int, _tokens string, _copy array<map<string,string>>"


def documents(spark, texts, langs=None):
    langs = langs or ["xx"] * len(texts)
    return spark.createDataFrame([(k, text, lang, {"a": k}, "d", 1, None, [{"b": "c"}]) for k, (text, lang) in enumerate(zip(texts, langs))], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path_factory):
    """Labels and a benchmark of two items."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30)), (2, prose(901, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_near_duplicates_leave_the_first(spark, folder):
    texts = [prose(1, 90), None, "", prose(1, 90) + " end", prose(2, 50), prose(2, 50), None]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id in (0, 1, 4)"))  # repeated rows: one of each stays
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["share"]["a"]) for r in kept.collect()) == Counter((k, k) for k in (0, 1, 2, 4, 6))


def test_leaks_go(spark, folder):
    texts = [prose(1, 90), f"{prose(2, 50)} {prose(900, 30)} {prose(3, 50)}", None, "", prose(901, 40), prose(901, 15)]
    docs = documents(spark, texts)
    kept = corpus_pipeline.drop_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 2, 3, 5}


def test_rare_languages_are_repeated(spark, folder):
    langs = ["xx" if k % 10 else "yy" for k in range(200)]
    texts = [" ".join(w + lang for w in prose(k, 40).split()) for k, lang in enumerate(langs)]
    docs = documents(spark, texts, langs)
    mixed = corpus_pipeline.even_out_languages(spark, docs, folder)
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert mixed.columns == docs.columns and set(copies) == set(range(200))
    assert sum(copies[k] for k in range(0, 200, 10)) > 40 and all(copies[k] == 1 for k in range(200) if k % 10)


def test_good_text_stays(spark, folder):
    texts = [prose(k, 60) if k % 2 else " ".join(f"{w}##" for w in prose(k, 60).split()) for k in range(200)]
    docs = documents(spark, texts)
    kept = corpus_pipeline.keep_good_text(spark, docs, folder)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(1, 200, 2))
