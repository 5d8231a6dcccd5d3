"""The corpus operators as Spark jobs over small tables with odd rows, made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import (
    exact_dedup,
    near_duplicates,
    packing,
    pivot_search,
    pseudonyms,
    token_files,
    warc,
)
from cardwatch.llm.encoding import read_tokenizer

WORDS = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (1, "a b", "x"), (2, " ab ", None), (3, None, "y"), (4, "", "y"), (None, "alone", "z"), (5, WORDS, "x"),
    (6, WORDS.upper(), "x"), (7, WORDS + " end", "x"), (8, WORDS[:40], "x"), (9, "long " * 9000, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, digest string")


def test_exact_copies(docs):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    assert found[1] == found[2][:2] + (False,) == (2, 2, False) and found[2] == (2, 2, True)
    assert found[3] == (3, 2, True) and found[4] == (3, 2, False) and found[None] == (None, 1, True)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[5] == (56, 5) and found[6] == (56, 5) and found[7] == (57, 5) and found[8][1] == 8
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[None][1] is None and len(found) == len(ROWS)


def test_near_duplicates_with_negative_ids(spark):
    def text(i, end=""):
        return " ".join(f"t{i}w{j}" for j in range(80)) + end

    # The copies are in other partitions than their originals.
    rows = [(-i, text(i)) for i in range(1, 21)] + [(-100 - i, text(i, " end")) for i in range(1, 21)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: -100 - (-i) % 100 for i, _ in rows}


def test_packing_and_token_files(spark, docs, tmp_path):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(docs, tokenizer, end_id=0, capacity=100).collect()
    assert {p.doc_id for p in pieces} == {r[0] for r in ROWS} and max(p.offset + p.length for p in pieces) <= 100
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer, end_id=0)
    files = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [f.doc_id for f in files] == [None, *range(1, 10)]
    assert sum(p.length for p in pieces) == files[-1].start + files[-1].n_tokens


def test_archives_and_pseudonyms(spark, docs, tmp_path):
    pages = [(3, "u", "é" * 60), (1, None, "é" * 60), (2, "u", "é" * 60), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    found = {r.page_id: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert found[1] == ("response", 120, None) and found[2] == found[3] == ("revisit", 120, 1)
    assert found[4] == ("response", 0, None) and found[6] == ("response", 5, None)
    same = pseudonyms.pseudonymize_documents(docs, b"k")
    assert same.columns == [*docs.columns, "personal_data"] and same.drop("personal_data").exceptAll(docs).isEmpty()


def test_pivot_search_equals_brute_force(spark):
    rows = np.random.default_rng(2).normal(size=(250, 8))
    rows[7] = rows[3]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(250, None), (251, [1.0, None]), (252, [float("nan")])]
    vectors = pivot_search.integer_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"), 1024)
    found = pivot_search.top_products(vectors, "vec_id % 50 = 0", k=4).orderBy("query_id", "rank").collect()
    whole = np.floor(rows * 1024).astype(int)
    expected = []
    for q in range(0, 250, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(250) if i != q)[:4]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_repeated_vectors_take_one_rank(spark):
    rows = np.random.default_rng(3).integers(-1000, 1000, (60, 8)).tolist()
    once = spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<long>")
    expected = pivot_search.top_products(once, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    for repeated in (once.union(once.filter("vec_id = 20")), once.union(once)):
        found = pivot_search.top_products(repeated.coalesce(1), "vec_id % 20 = 0")
        assert found.orderBy("query_id", "rank").collect() == expected


def test_stages_keep_one_row_of_each_text(spark):
    rows = [
        (0, 2, "a b"), (1, 2, "a b"), (2, 2, "ab"), (3, 1, "ab"),  # repeated, and a shorter copy
        (4, None, "c"), (5, None, "c"), (6, 3, "d"), (7, 4, "d"), (8, 4, "only here"),
    ]
    docs = spark.createDataFrame(rows, "row_id long, doc_id long, text string")
    kept = corpus_pipeline.without_exact_copies(spark, docs, "")
    assert sorted(r.row_id for r in kept.collect()) == [0, 4, 6, 8] and kept.columns == docs.columns
    near = [(0, None, WORDS), (1, 9, WORDS + " end"), (2, 8, WORDS + " stop"), (3, 9, "only here"), (4, None, "nor there")]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(near, docs.schema), "")
    assert sorted(r.row_id for r in kept.collect()) == [2, 3, 4]


def test_empty_tables(spark, docs):
    none, tokenizer = docs.filter(F.lit(False)), read_tokenizer("byte_bpe_50k.json")
    assert packing.pack(none, tokenizer, 0).isEmpty() and exact_dedup.exact_copies(none).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert pivot_search.top_products(vectors, "vec_id = 0").isEmpty()
