"""Directly addressable codes and the token files encoded with them."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from labstrata.llm import direct_codes
from labstrata.llm.direct_codes import CodeReader
from labstrata.llm.token_files import read_documents, read_spans, write_token_files
from labstrata.llm.tokenizing import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df

ROWS = [
    *((7 * n % 101, generate_text(n, 3 * n)) for n in range(100)),
    (500, generate_text(0, 50_000)),
    *EDGE_CASE_ROWS,
]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def generate_skewed_ids(size):
    rng = np.random.default_rng(size)
    return (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype("<u4")


@pytest.mark.parametrize("widths", [direct_codes.WIDTHS, (4,) * 8, (8,) * 4])
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 1500])
def test_point_and_range_reads_round_trip(size, widths):
    ids = generate_skewed_ids(size)
    reader = CodeReader(pa.BufferReader(direct_codes.encode(ids, widths)))
    assert [reader[position] for position in range(len(reader))] == ids.tolist()
    for start, stop in np.sort(
        np.random.default_rng(0).integers(0, size + 1, (50, 2))
    ).tolist():
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, size + 1)


def test_point_lookup_reads_few_bytes_from_large_file():
    ids = generate_skewed_ids(10**6)
    encoded, read_sizes = direct_codes.encode(ids), []

    class ReaderSpy:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return encoded[offset : offset + size]

    position = int(np.flatnonzero(ids > 2**30)[-1])
    assert CodeReader(ReaderSpy())[position] == ids[position]
    assert sum(read_sizes) < 500


def test_small_ids_use_one_byte_and_invalid_format_is_rejected():
    assert len(direct_codes.encode(np.arange(10_000, dtype="<u4") % 256)) < 10_100
    with pytest.raises(ValueError, match="not a file"):
        CodeReader(pa.BufferReader(b"PAR1" * 10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "with space")
    write_token_files(
        create_documents_df(spark, ROWS),
        path,
        get_tokenizer_path(),
        0,
        tokens_per_file=2000,
    )
    return path


def test_documents_round_trip_with_offsets_in_id_order(spark, folder, ids_of):
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = [[*ids_of(text), 0] for _, text in sorted_rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(sorted_rows, offsets, ids)
    ]
    stored_rows = sorted(
        read_documents(spark, folder).collect(), key=lambda row: row.start
    )
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows] == expected

    readers = [
        CodeReader(pa.memory_map(str(p))) for p in sorted(Path(folder).glob("codes/*"))
    ]
    assert len(readers) > 8
    assert np.concatenate([r.read(0, len(r)) for r in readers]).tolist() == sum(ids, [])


def test_read_spans_supports_random_access(spark, folder, ids_of):
    ids = [*ids_of(dict(ROWS)[500]), 0]
    valid_spans = [
        (500, 77_777, 3),
        (500, 77_780, 1),
        (500, len(ids) - 2, 10),
        (500, 0, 1),
        (500, 0, 1),
    ]
    invalid_spans = [
        (500, len(ids), 1),
        (500, -1, 1),
        (500, 0, 0),
        (501, 0, 1),
        (None, 0, 1),
        (500, None, 1),
    ]
    requests_df = create_df(
        spark, "doc_id bigint, position int, length int", valid_spans + invalid_spans
    )
    rows = read_spans(requests_df, folder).collect()
    assert Counter(
        (row.position, *unpack_token_ids(row.ids)) for row in rows
    ) == Counter(
        (start, *ids[start : start + length]) for _, start, length in valid_spans
    )


def test_write_fails_if_output_already_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ROWS), folder, get_tokenizer_path(), 0
        )


def test_empty_table_produces_empty_index(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 0
    )
    assert read_documents(spark, str(tmp_path)).isEmpty()
