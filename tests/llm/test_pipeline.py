"""Tests for the corpus pipeline. The toxic phrases and the credential are synthetic."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from labstrata.llm.credentials import MASK
from labstrata.session import materialize
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df

SHARED_PASSAGE = generate_text(-1, 60)
CLEAN_DOCS = {1000 + n: generate_text(1000 + n, 80) for n in range(120)}
TOXIC_DOCS = {
    2000 + n: f"{generate_text(2000 + n, 80)} you grobbling snerk" for n in range(40)
}
INJECTED_DOCS = {
    1: generate_text(5001, 3000),
    2: generate_text(5001, 3000),
    3: f"{generate_text(5001, 3000)} more",
    4: f"{generate_text(5004, 300)} {SHARED_PASSAGE}",
    5: f"{SHARED_PASSAGE} {generate_text(5005, 300)}",
    6: f"{generate_text(5006, 80)} token = madeUpForTheTest",
}


def write_corpus(spark, folder, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    rows = [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *EDGE_CASE_ROWS]
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    results = {"input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, folder))
    return results


def texts(docs_df):
    return {row.doc_id: row.text for row in docs_df.collect()}


def test_intermediate_stages_preserve_schema(stages):
    assert all(
        docs_df.dtypes == stages["input"].dtypes
        for docs_df in list(stages.values())[:-1]
    )


def test_toxicity_filter_removes_only_toxic_documents(stages):
    assert (
        texts(stages["input"]).keys() - texts(stages["toxicity"]).keys()
        == TOXIC_DOCS.keys()
    )


def test_near_dedup_keeps_one_document_per_cluster(stages):
    removed_ids = (
        texts(stages["toxicity"]).keys() - texts(stages["simhash_near_dedup"]).keys()
    )
    assert removed_ids == {2, 3, 900, 901}


def test_deduplicates_passages_redacts_secrets_and_preserves_clean_text(stages):
    expected = {
        1: INJECTED_DOCS[1],
        4: INJECTED_DOCS[4],
        5: generate_text(5005, 300),
        -5: None,
        **CLEAN_DOCS,
    }
    expected[6] = f"{generate_text(5006, 80)} token = {MASK}"
    assert expected.items() <= texts(stages["secret_scans"]).items()


def test_packed_sequences_match_cleaned_text_tokens(stages, ids_of):
    cleaned_rows = stages["secret_scans"].collect()
    chunks = stages["packing"].collect()
    assert sum(row.length for row in chunks) == sum(
        len(ids_of(row.text)) + 1 for row in cleaned_rows
    )
    token_ids = np.array([*ids_of(texts(stages["secret_scans"])[6]), 1], "<u4")
    for row in (row for row in chunks if row.doc_id == 6):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
