"""Tests for invalid UTF-8 handling. The corrupted bytes and the credential are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, unhex

from labstrata.llm import queries
from labstrata.llm.corpus import read_table
from labstrata.llm.credentials import MASK, redact_secrets
from labstrata.llm.fingerprints import fingerprint_documents
from labstrata.llm.substrings import remove_duplicate_substrings
from tests.support import create_df

INVALID_UTF8_TEXTS = [
    b"cut \xe4\xb8 short, MIT \xff License, cc by \x80",
    b"\xf0\x9f \xc3 token = madeUpForTheTest \xf0",
    b"\xff",
]
REPORTS = [
    queries.license_report,
    queries.repeated_passage_report,
    queries.secret_report,
    queries.packed_sequences,
    queries.token_file_report,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.bpe_round_trip,
]


def create_corpus_df(spark, texts):
    docs_df = create_df(
        spark, "doc_id bigint, text string", list(enumerate(map(bytes.hex, texts)))
    )
    return docs_df.withColumn("text", unhex("text").cast("string")).coalesce(1)


def collect_text_bytes(docs_df):
    rows = docs_df.select("doc_id", col("text").cast("binary")).collect()
    return [bytes(row.text) for row in sorted(rows)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return directories for the invalid corpus and a copy with bad bytes replaced by U+FFFD."""
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("broken", "mended")]
    sanitized_texts = [
        text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS
    ]
    labels_df = create_df(spark, "doc_id bigint, toxic int", [(0, 0), (1, 1)])
    for folder, texts in zip(folders, (INVALID_UTF8_TEXTS, sanitized_texts)):
        create_corpus_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
        labels_df.write.parquet(f"{folder}/labels.parquet")
    return folders


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run all reports on both corpora concurrently, since each uses only one core."""

    def collect_report(report, folder):
        return Counter(report(spark, folder).collect())

    with ThreadPoolExecutor(8) as pool:
        yield {
            report: [pool.submit(collect_report, report, f) for f in folders]
            for report in REPORTS
        }


@pytest.mark.parametrize("report", REPORTS)
def test_invalid_utf8_is_read_as_replacement_characters(report, results):
    invalid_result, sanitized_result = (future.result() for future in results[report])
    assert invalid_result and invalid_result == sanitized_result


def test_fingerprints_match_sanitized_text(spark, folders):
    invalid_df, sanitized_df = (
        fingerprint_documents(read_table(spark, f, "documents")) for f in folders
    )
    assert invalid_df.collect() == sanitized_df.collect()


def test_redaction_masks_secret_and_preserves_bytes_in_other_rows(spark):
    masked = (
        INVALID_UTF8_TEXTS[1]
        .decode(errors="replace")
        .replace("madeUpForTheTest", MASK)
        .encode()
    )
    assert collect_text_bytes(
        redact_secrets(create_corpus_df(spark, INVALID_UTF8_TEXTS))
    ) == [INVALID_UTF8_TEXTS[0], masked, INVALID_UTF8_TEXTS[2]]


def test_substring_dedup_sanitizes_only_modified_text(spark):
    docs_df = create_corpus_df(
        spark, [b"\xff one two three", b"one two three \xe4\xb8 four"]
    )
    deduplicated = "\N{REPLACEMENT CHARACTER} four".encode()
    assert collect_text_bytes(remove_duplicate_substrings(docs_df, window=3)) == [
        b"\xff one two three",
        deduplicated,
    ]
