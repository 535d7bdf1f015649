"""Substring deduplication."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from labstrata.llm import substrings
from labstrata.llm.substrings import find_longest_repeats, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_documents_df,
    generate_text,
)
from tests.support import values


def brute_force_deduplicate(rows, window):
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return words_by_doc


@pytest.fixture(scope="module")
def patchwork():
    """Return documents built from overlapping spans of one text, plus some with internal repeats."""
    rng = Random(0)
    source_words = generate_text(0, 600).split()
    rows = [
        (1000, "la " * 70),
        (1001, "to be or not " * 30),
        (1002, generate_text(1, 40_000, 3)),
    ]
    for doc_id in rng.sample(range(-100, 500), 120):
        starts = rng.sample(range(len(source_words)), 3)
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(45)]
        ]
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    return rows + [(2000 + i, rows[5][1]) for i in range(60)]


@pytest.mark.parametrize("window", [3, 13, 20])
def test_deduplication_matches_brute_force(window, spark, patchwork):
    rows = remove_duplicate_substrings(
        create_documents_df(spark, patchwork), window, counts="counts"
    ).collect()
    expected = brute_force_deduplicate(patchwork, window)
    assert {row.doc_id: row.text.split() for row in rows} == expected
    word_counts = {doc_id: len(text.split()) for doc_id, text in patchwork}
    for row in rows:
        assert row.counts == (
            word_counts[row.doc_id],
            word_counts[row.doc_id] - len(expected[row.doc_id]),
        )


def test_handles_edge_cases_and_preserves_formatting(spark):
    passage = generate_text(2, 25)
    other_passage = generate_text(3, 25)
    unchanged_rows = [
        (1, f" {passage}\n"),
        (None, passage),
        (None, other_passage),
        *[(3, other_passage)] * 4,
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(
        spark, [*unchanged_rows, (2, f"Title\n\n{passage}\nThe\tend.\n"), (4, passage)]
    )
    deduplicated_df = remove_duplicate_substrings(docs_df)
    rows = deduplicated_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        [
            *((*row, None) for row in unchanged_rows),
            (2, "Title\n\nThe\tend.", 15),
            (4, "", 0),
        ]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_columns_pass_through(docs_df, rows)


def test_window_doubles_until_no_candidates_remain(spark):
    long_text = generate_text(4, 45)
    short_text = generate_text(5, 19)
    rows = [
        (1, long_text),
        (2, f"x {long_text}"),
        (3, f"{short_text} y {short_text}"),
        (4, generate_text(6, 100)),
    ]
    repeats_df = find_longest_repeats(create_documents_df(spark, rows), shortest=10)
    assert values(repeats_df) == Counter([(1, 40), (2, 40), (3, 10)])


def test_empty_table_stops_after_first_level_and_returns_no_rows(spark, monkeypatch):
    lengths, run_level = [], substrings._run_level

    def run_level_spy(pending, level, n_windows):
        lengths.append(level.length)
        return run_level(pending, level, n_windows)

    monkeypatch.setattr(substrings, "_run_level", run_level_spy)
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()
    assert lengths == [5]


def test_hot_key_emits_only_two_windows_per_batch():
    rows = [
        {"key": {"doc_id": n, "edition": 0}, "text": "a b c d e"} for n in range(1000)
    ]
    batch = pa.RecordBatch.from_pylist([row | {"candidates": None} for row in rows])
    bucket_row, _ = substrings._partition_windows(
        substrings._Level(5, 10, False), 64, batch
    ).to_pylist()
    assert len(bucket_row["content"]) == 2 * substrings._SHORT_WINDOW_DTYPE.itemsize


def test_only_buckets_with_duplicates_emit_matches():
    rows = [
        {
            "key": {"doc_id": n, "edition": 0},
            "text": f"{generate_text(n, 500)} a b c d e",
        }
        for n in range(2)
    ]
    batch = pa.RecordBatch.from_pylist([row | {"candidates": None} for row in rows])
    level = substrings._Level(5, 10, False)
    partitioned = pa.table(substrings._partition_windows(level, 2**20, batch))
    matches = [
        row
        for row in substrings._find_duplicate_windows(level, partitioned).to_pylist()
        if not row["members"]
    ]
    assert len(partitioned) > 900
    assert [len(row["content"]) for row in matches] == [
        2 * substrings._MATCH_DTYPE.itemsize
    ]
