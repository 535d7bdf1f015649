"""Tests for sequence packing by power-of-two decomposition."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from labstrata.llm.packing import split_power_of_two_chunks, pack
from labstrata.llm.tokenizing import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text

ROWS = [
    *((n, generate_text(n, 5 * n)) for n in range(80)),
    (100, generate_text(0, 50_000)),
    *EDGE_CASE_ROWS,
]


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_power_of_two_chunks(np.array([2600, 1, 4096]), 2048)
    assert doc_indices.tolist() == [0, 0, 0, 0, 1, 2, 2]
    assert lengths.tolist() == [2048, 512, 32, 8, 1, 2048, 2048]


@pytest.fixture(scope="module")
def sequences(spark):
    packed_rows = pack(
        create_documents_df(spark, ROWS), get_tokenizer_path(), end_id=1, longest=256
    ).collect()
    return sorted(packed_rows, key=lambda row: row.sequence_id)


def test_each_token_belongs_to_exactly_one_chunk(sequences, ids_of):
    expected = Counter()
    for doc_id, text in ROWS:
        token_ids = np.array([*ids_of(text), 1], "<u4")
        start = 0
        while remaining := len(token_ids) - start:
            length = min(256, 2 ** (remaining.bit_length() - 1))
            expected[
                doc_id,
                start,
                length,
                token_ids[start : start + length].tobytes(),
                len(token_ids),
            ] += 1
            start += length
    assert (
        Counter((*row[:3], bytes(row.ids), row.doc_tokens) for row in sequences)
        == expected
    )


def test_each_chunk_is_a_sequence_with_contiguous_ids_per_bucket(sequences):
    assert [(row.sequence_id, row.offset) for row in sequences] == [
        (sequence_id, 0) for sequence_id in range(len(sequences))
    ]
    buckets = {
        length: list(rows)
        for length, rows in groupby(sequences, lambda row: row.length)
    }
    assert list(buckets) == [2**power for power in range(9)]
    assert sum(map(len, buckets.values())) == len(sequences)
    for rows in buckets.values():
        assert [row.bucket_position for row in rows] == list(range(len(rows)))
    starts = [row.start for row in buckets[256] if row.doc_id == 100]
    assert starts == list(range(0, 256 * len(starts), 256))


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(
            create_documents_df(spark, ROWS),
            get_tokenizer_path(),
            end_id=1,
            longest=1000,
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        create_documents_df(spark, []), get_tokenizer_path(), end_id=1
    ).isEmpty()
