"""Rows that repeat an id, have none, or bring columns that an operator uses.  All rows are made up for the tests."""

import numpy as np
import pytest

from tessera.llm import archives, line_quality, personal_data, top_vectors
from tessera.session import run_folder


def test_a_page_id_with_two_payloads(spark):
    pages = spark.createDataFrame([(2, "u", "same"), (2, "u", "another page"), (1, "u", "same")], "page_id long, url string, html string")
    got = archives.archive_pages(pages, run_folder(spark, "archives")).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in got) == [
        (1, 4, "revisit"), (2, 4, "response"), (2, 12, "response")]


def test_repeated_vectors_take_one_rank(spark):
    rows = [(i, [float(i)]) for i in (1, 2, 3, 50)]
    vectors = top_vectors.whole_vectors(spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>"))
    got = top_vectors.top_vectors(vectors.where("vec_id = 50"), vectors).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [3, 2, 1]
    assert top_vectors.top_vectors(vectors.limit(0), vectors).count() == 0


def test_quality_keeps_large_ids_next_to_missing_ones(spark):
    field = line_quality.LineField(np.zeros((13, 2)), np.zeros((2, 2)))
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "c"), (5, "d"), (5, "d")], "doc_id long, text string").coalesce(1)
    assert sorted(r["doc_id"] or 0 for r in line_quality.line_quality(docs, field).collect()) == [0, 5, 5, 2**60 + 1]


@pytest.mark.parametrize("column", ["personal_data", "kind"])
def test_masking_keeps_other_columns(spark, column):
    docs = spark.createDataFrame([(1, "write to a.b@example.org now", "own")], f"doc_id long, text string, {column} string")
    assert tuple(personal_data.mask_personal_data(docs).first()) == (1, "write to <email> now", "own")
