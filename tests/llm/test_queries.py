"""Tests for the corpus queries on realistic sample data."""

import zlib
from collections import Counter

import numpy as np
import pytest

from labstrata.llm import queries
from labstrata.specs import build_spec_sql
from tests.support import assert_matches_sql, run_sql


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.repeated_passage_report]
)
def test_corpus_query_matches_sql_spec(query, spark, sample_dir):
    assert_matches_sql(
        query(spark, sample_dir).collect(), sample_dir, build_spec_sql(query.__name__)
    )


def test_token_file_report_checksums_match_reference_tokenizer(
    spark, sample_dir, ids_of
):
    expected, start = set(), 0
    for doc_id, text in run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    )[1]:
        token_ids = np.array([*ids_of(text), 0], "<u4")
        expected.add((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        set(map(tuple, queries.token_file_report(spark, sample_dir).collect()))
        == expected
    )


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
