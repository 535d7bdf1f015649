"""Toxicity scoring. The insults and groups in these tests are fictional."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from labstrata.llm import toxicity
from labstrata.llm.factorization import FactorizationMachine, SparseRows
from labstrata.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
TRAIN_SIZE = 1500


def make_labeled_comment(seed):
    """Return (text, label), where toxicity depends on a word-group pair and no single word predicts it."""
    rng = Random(seed)
    word, group = rng.randrange(2), rng.randrange(2)
    text = f"{('grob', 'snerk')[word]} {generate_text(seed, 8, 300)} {('zarns', 'quils')[group]}"
    return text, int(word == group)


@pytest.fixture(scope="module")
def remarks(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((n, make_labeled_comment(n)[0]) for n in range(2000)),
            *EDGE_CASE_ROWS[:1],
            (None, "x"),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, make_labeled_comment(1)[1]),
        (-5, 0),
        (-6, 1),
    ]
    return docs_df, create_df(
        spark,
        LABEL_SCHEMA,
        [
            *((n, make_labeled_comment(n)[1]) for n in range(TRAIN_SIZE)),
            *edge_case_labels,
        ],
    )


@pytest.fixture(scope="module")
def model(remarks):
    return fit_toxicity(*remarks)


def held_out_accuracy(model, docs_df):
    scores = model.score(docs_df.filter(f"doc_id >= {TRAIN_SIZE}")).collect()
    return np.mean(
        [(row.score >= 0.5) == make_labeled_comment(row.doc_id)[1] for row in scores]
    )


def test_learns_feature_interactions_that_linear_model_misses(remarks, model):
    assert held_out_accuracy(model, remarks[0]) > 0.97
    assert held_out_accuracy(fit_toxicity(*remarks, n_factors=0), remarks[0]) < 0.65


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(0, 100_000))]
    scores = model.score(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (-5, 900, 901)}) == 1


def test_filter_keeps_non_toxic_rows_unchanged(spark, model):
    clean_rows = [(1, "grob quils"), (1, "grob quils"), (None, "Snerk, ZARNS!")]
    docs_df = create_documents_df(
        spark, [*clean_rows, (2, "GROB zarns"), (None, "quils snerk")]
    )
    filtered_rows = model.keep_clean(docs_df).collect()
    assert Counter(row[:2] for row in filtered_rows) == Counter(clean_rows)
    assert_columns_pass_through(docs_df, filtered_rows)


def test_sample_size_is_bounded(remarks):
    examples_df, sample_size, _ = toxicity._sample_examples(*remarks, most=100)
    assert examples_df.count() == sample_size == 100


def test_model_without_labels_keeps_all_rows_and_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, create_df(spark, LABEL_SCHEMA, []))
    assert model.keep_clean(create_documents_df(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
    assert not model.score(empty_df).collect()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseRows(
        np.array([0, 1, 2, 1, 2]), rng.random(5), np.array([0, 3, 3, 5])
    )
    labels = np.array([1, 0, 0])
    parameters = [rng.normal(size=shape) for shape in (1, 3, (2, 3))]
    fm = FactorizationMachine(*parameters)

    def compute_loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(features))).mean()

    for parameter, gradient in zip(parameters, fm.gradients(features, labels)):
        for index, derivative in zip(np.ndindex(parameter.shape), np.ravel(gradient)):
            loss_before = compute_loss()
            parameter[index] += 1e-6
            assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
                derivative, abs=1e-4
            )
