"""Exact duplicates: the smallest id stays, white space runs are equal, odd rows have a defined result."""

import os

import duckdb

from stratus.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, copy_groups, drop_copies, duplicate_documents


def test_groups_and_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, "a  b"), (3, "a\n\tb"), (9, "a b"), (4, "A b"), (7, None), (6, ""), (8, "a b"), (4, "A b"), (1, " a b"),
         (None, "only"), (2, "x" * 50_000)], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size) for r in copy_groups(docs).collect()}
    assert got == {(5, 3, 3), (3, 3, 3), (9, 3, 3), (4, 4, 2), (7, 6, 2), (6, 6, 2), (8, 8, 1), (1, 1, 1),
                   (None, None, 1), (2, 2, 1)}
    assert sorted(r.doc_id or 0 for r in copy_groups(docs).filter("kept").collect()) == [0, 1, 2, 3, 4, 6, 8]


def test_dropping_keeps_all_columns_and_one_repeated_row(spark):
    docs = spark.createDataFrame([(1, "t", "x", 1), (1, "t", "x", 1), (2, "t", "y", 2), (3, None, "z", 3)],
                                 "doc_id long, text string, keep_id string, kept int")
    out = drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "t", "x", 1), (3, None, "z", 3)]
    assert drop_copies(docs.limit(0)).count() == 0


def test_matches_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    duck = duckdb.connect()
    duck.sql(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = sorted(duck.sql(DUPLICATE_DOCUMENTS_SQL).fetchall())
    assert sorted(map(tuple, duplicate_documents(spark, root).collect())) == want


def test_main_path_has_no_python(spark, data_dir):
    plan = duplicate_documents(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
