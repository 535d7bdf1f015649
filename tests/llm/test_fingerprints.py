"""Tests for fingerprinting with locally consistent parsing."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from labstrata.llm import fingerprints
from labstrata.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    iter_phrase_levels,
)
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df


def get_fingerprints_by_level(text):
    return [hashes.tolist() for hashes, _ in iter_phrase_levels(pa.array([text]))]


@pytest.mark.parametrize("shift", [1, 2, 3, 17, 1000])
def test_substring_interior_hashes_are_shift_invariant(shift):
    substring = generate_text(0, 3000)
    standalone = get_fingerprints_by_level(substring)
    embedded = get_fingerprints_by_level(
        generate_text(1, 999)[:shift] + substring + "end"
    )
    for standalone_hashes, embedded_hashes in zip(
        standalone[:6], embedded[:6], strict=True
    ):
        interior = standalone_hashes[8:-4]
        assert interior and str(interior)[1:-1] in str(embedded_hashes)


@pytest.mark.parametrize(
    "text", ["a", "a" * 1000, "ab" * 1000, "aab" * 999, generate_text(2, 1000)]
)
def test_each_level_at_least_halves_sequence_length(text):
    sizes = [len(text), *map(len, get_fingerprints_by_level(text))]
    assert sizes[-1] == 1
    assert all(
        next_size <= max(size // 2, 1) for size, next_size in zip(sizes, sizes[1:])
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\x00é", max_size=30), min_size=1))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = list(fingerprints._compute_fingerprints(pa.array(texts), 8))
    assert batch_fingerprints == [
        next(fingerprints._compute_fingerprints(pa.array([text]), 8)) for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(3, 4000)
    unrelated_text = generate_text(4, 4000).replace("w", "v")
    mid = len(text) // 2
    versions = [
        text,
        text[mid:] + text[:mid],
        text[:mid] + unrelated_text[mid:],
        unrelated_text,
        "",
        None,
    ]
    df = create_df(spark, "version string", [(version,) for version in versions])
    score = estimate_similarity(
        fingerprint(lit(text), 256), fingerprint(col("version"), 256), 256
    )
    identical, rotated, half_overlap, unrelated, empty, null = (
        row[0] for row in df.select(score).collect()
    )
    assert (
        identical == 1
        and rotated > 0.95
        and 0.25 < half_overlap < 0.5
        and unrelated < 0.1
    )
    assert empty == null == 0


def test_edge_case_fingerprints_are_bounded_and_depend_only_on_text(spark):
    rows = [(1, generate_text(5, 100_000)), *EDGE_CASE_ROWS]
    actual = fingerprint_documents(create_documents_df(spark, rows)).collect()
    expected = fingerprints._compute_fingerprints(
        pa.array([text or "" for _, text in rows]), 64
    )
    assert Counter(map(tuple, actual)) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert max(len(row.fingerprint) for row in actual) == 16 + 64 * 9


def test_empty_input_returns_no_rows(spark):
    assert not fingerprint_documents(create_documents_df(spark, [])).collect()
