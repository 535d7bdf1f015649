"""Unit tests for column expressions."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from labstrata.functions import identifiers as ids
from labstrata.functions import json_fields, parsing, usage_metadata
from labstrata.functions.hashing import fingerprint, hash_key, link_key
from labstrata.operators.cleaning import (
    SHEET_PLACEHOLDERS,
    WHITESPACE,
    strip_cells,
    clean_whitespace,
)
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Assert that an expression on column ``x`` maps each input string to its expected value."""

    def assert_expression(expression, expected, prepare=lambda df: df):
        df = create_df(
            spark, "given string, x string", [(text, text) for text in expected]
        )
        assert dict(prepare(df).select("given", expression).collect()) == expected

    return assert_expression


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hash_keys_skip_nulls_but_fingerprints_are_distinct(spark):
    pairs = [("é", "b"), ("éb", None), (None, "éb"), ("éb", "")]
    hashed_df = create_df(spark, "a string, b string", pairs).select(
        hash_key("a", "b"), link_key("a", "b"), fingerprint("a", "b")
    )
    hash_keys, link_keys, fingerprints = zip(*hashed_df.collect())
    assert set(hash_keys) == {sha256_hex("éb")}
    assert link_keys[0] == sha256_hex(sha256_hex("é") + sha256_hex("b"))
    assert len(set(fingerprints)) == len(pairs)


def test_whitespace_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {c for c in map(chr, range(0x110000)) if c.isspace()} - separators
    )


def test_placeholders_are_matched_before_stripping(check):
    expected = {
        "-": None,
        "__": None,
        " - ": "-",
        " ": "",
        f"{WHITESPACE}a\nb{WHITESPACE}": "a\nb",
    }
    check("x", expected, lambda df: strip_cells(df, ["x"], SHEET_PLACEHOLDERS))


def test_clean_whitespace_removes_only_line_breaks_and_outer_spaces(check):
    check(
        "x",
        {"\n a\r\nb ": "ab", "\ta": "\ta", "-": "-"},
        lambda df: clean_whitespace(df, ["x"]),
    )


def test_parses_decimals(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "2.": "2",
        "1.5E2": "150",
    }
    valid |= {"0e50": "0", "1e-999999999": "0", "99999999.994": "99999999.99"}
    invalid = [
        "99999999.995",
        "1e999999999999",
        "1,5",
        "NaN",
        "1d",
        "\t1",
        "1\n",
        ".",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    check(
        parsing.parse_decimal("x", "decimal(10, 2)"), expected | dict.fromkeys(invalid)
    )


def test_parses_dates(check):
    invalid = dict.fromkeys(
        ["2025-02-29", "2024-2-29", "0000-01-01", "2024", " 2024-02-29", None]
    )
    leap_day = date(2024, 2, 29)
    check(
        parsing.parse_iso_date("x"),
        invalid | {"2024-02-29": leap_day, "2024-02-29T01": None},
    )
    check(
        parsing.parse_leading_date("x"),
        invalid | {"2024-02-29T23:00:00-05:00": leap_day},
    )


def test_extracts_sequencing_run_dates(check):
    dates = {
        "691231": date(2069, 12, 31),
        "700101": date(1970, 1, 1),
        "20250403": date(2025, 4, 3),
    }
    dates |= dict.fromkeys(["250230", "2504031", "00000101", "x250403"])
    expected = {
        f"{prefix}_LH90001_0038_BZYSG4E3FR": day for prefix, day in dates.items()
    }
    check(ids.sequencing_run_date("x"), expected)


def test_extracts_path_components(check):
    check(
        ids.file_name("x"),
        {"a/b\\c.d": "c.d", "/a": "/a", "a/": "", "a\n/b": "b", "": ""},
    )
    check(ids.extract_extension("x", 2), {"a.fastq.gz": "fastq", "gz": "", ".gz": ""})
    check(ids.cohort_id("x"), {"byob-icav2/a/b/": "a", "byob-icav2/a": None})
    run_id = "20250101abcdEF01"
    check(
        ids.portal_run_id("x"),
        {f"a/{run_id}/": run_id, f"{run_id}/": None, f"a/{run_id}x/": None},
    )
    check(
        ids.extract_library_ids("x"),
        {"L24000012_LPRJ240001/L2400001": ["L2400001", "LPRJ240001"]},
    )


def test_gets_metadata_value_by_key(check):
    expected = {
        "id:1|id:2": "2",
        "id:1|id:": None,
        "id": "id",
        "id:a:b|x": "a:b",
        "id:1|idx": "1",
    }
    check(
        usage_metadata.get_metadata_value("x", "id"),
        expected | {"xid:1| id:2|ID:3": None, None: None},
    )


def test_is_json_accepts_only_a_single_complete_value(check, spark):
    json_fields.allow_duplicate_keys(spark)
    # The malformed documents are synthetic test data.
    valid = ["{}", " [1] ", "null", '"a"', '{"a": 1, "a": 2}']
    invalid = [
        "{} x",
        "{}}",
        "{}]",
        "1,2",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
        '"a\nb"',
        "",
        None,
    ]
    check(
        json_fields.is_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_staging_text_preserves_number_formatting(check):
    cases = {
        '"a \\"1\\" \\\\"': 'a "1" \\',
        '"null"': "null",
        "null": "None",
        "true": "True",
    }
    cases |= {
        number: number for number in ["80.0", "1.50", "-1e-05", "0.0001", "9" * 50]
    }
    cases |= {'{"b": 1, "a": [2.0, null]}': '{"b":1,"a":[2.0,null]}'}
    expected = {f'{{"n": 1, "v": {value}}}': text for value, text in cases.items()}
    check(
        json_fields.get_staging_text("x", "verbatim", "$.v", absent="?"),
        expected | {'{"V": 1}': "?"},
        lambda df: df.withColumn("verbatim", json_fields.parse_numbers_as_strings("x")),
    )
