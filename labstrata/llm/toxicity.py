"""Toxicity scoring with a factorization machine over hashed terms.

An insult and a mention of a group can be harmless separately but abusive together. A linear model
cannot capture this; a factorization machine's pairwise interactions can.

Spark draws a bounded sample of the labelled documents, hashes their terms and counts them by label.
The model is fitted on the most discriminative terms and on the most frequent ones, which may
matter only through interactions. Each full text is then scored map-side, without a shuffle.
"""

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    struct,
    xxhash64,
)

from labstrata.llm.arrays import flatten_values, to_list_array, lengths_to_offsets
from labstrata.llm.corpus import select_texts, sanitized_text_column
from labstrata.llm.factorization import (
    FACTORS,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from labstrata.llm.tasks import map_texts, ship_package, slice_batches
from labstrata.session import materialize

MAX_EXAMPLES = 50_000
MAX_DISCRIMINATIVE_TERMS = 8192
NUM_COMMON_TERMS = 100
STEM_LENGTH = 5
# Feature values are square roots of term counts per ``TYPICAL_WORD_COUNT`` words. Padding the
# length prevents inflated values for short texts.
TYPICAL_WORD_COUNT = 200
PADDING_WORDS = 100


def hash_terms(texts: pa.Array) -> SparseRows:
    """Return 32-bit hashes and feature values for each text's case-folded words and stems."""
    hashes, counts, sizes, lengths = [], [], [], []
    for text in texts.to_pylist():
        words = re.findall(r"\w+", text.casefold())
        terms = Counter(
            words + [f"{w[:STEM_LENGTH]}-" for w in words if len(w) >= STEM_LENGTH]
        )
        hashes += map(zlib.crc32, map(str.encode, terms))
        counts += terms.values()
        sizes.append(len(terms))
        lengths.append(len(words) + PADDING_WORDS)
    values = np.sqrt(TYPICAL_WORD_COUNT * np.array(counts) / np.repeat(lengths, sizes))
    return SparseRows(
        np.array(hashes, np.int64), values.astype(np.float32), lengths_to_offsets(sizes)
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Map hashed terms to their indices in ``terms``, dropping out-of-vocabulary terms."""
    rows = hash_terms(texts)
    indices = pd.Index(terms).get_indexer(rows.features).astype(np.int32)
    in_vocab = indices >= 0
    return SparseRows(
        indices[in_vocab],
        rows.values[in_vocab],
        lengths_to_offsets(in_vocab)[rows.offsets],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Selected term hashes and the factorization machine fitted on them, well under 1 MB in size."""

    terms: np.ndarray
    machine: FactorizationMachine

    def _scored(self, docs: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            scores = [
                self.machine.probabilities(_extract_features(batch["text"], self.terms))
                for batch in batches
            ]
            return pa.array(np.concatenate(scores))

        ship_package(docs.sparkSession)
        return docs.select(
            struct("*").alias("row"), score(sanitized_text_column()).alias("score")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 that depends only on the full text.

        Null or empty texts score the same as a text with no known terms, and identical texts get
        identical scores. Each input row produces one output row, even if its id is null or
        duplicated. Other columns are ignored, and empty input gives empty output.
        """
        return self._scored(docs).select("row.doc_id", "score")

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return self._scored(docs).where(col("score") < threshold).select("row.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, most: int
) -> tuple[DataFrame, int, int]:
    """Sample up to ``most`` labelled ids and return their texts, id count and toxic count."""
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    sample = materialize(sample, "labelled-sample")
    n_examples, n_toxic = sample.agg(count("*"), count_if("toxic")).first()
    # Broadcast the sample to avoid shuffling the texts; the limit bounds its size.
    return select_texts(docs).join(broadcast(sample), "doc_id"), n_examples, n_toxic


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = hash_terms(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows.owners()]
    indices, terms = pd.factorize(rows.features)
    toxic_counts, clean_counts = (
        np.bincount(indices[mask], minlength=len(terms))
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
    )


def _select_terms(examples: DataFrame, n_examples: int, n_toxic: int) -> np.ndarray:
    """Select the most frequent terms and those significantly associated with the label (G-test)."""
    if n_toxic in (0, n_examples):
        return np.empty(0, np.int64)
    g_statistic = " + ".join(
        f"if({label} = 0, 0, 2 * {label} * ln({label} / (toxic + clean) / {prior}D))"
        for label, prior in (
            ("toxic", n_toxic / n_examples),
            ("clean", 1 - n_toxic / n_examples),
        )
    )
    counts = materialize(
        map_texts(
            examples, _count_terms, "term bigint, toxic bigint, clean bigint", 2**22
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .selectExpr("term", "toxic + clean AS documents", f"{g_statistic} AS evidence")
        .where("documents > 1"),
        "term-counts",
    )
    discriminative = counts.where(col("evidence") >= 2 * math.log(n_examples))
    selected = [
        *discriminative.orderBy(desc("evidence"), "term").take(
            MAX_DISCRIMINATIVE_TERMS
        ),
        *counts.orderBy(desc("documents"), "term").take(NUM_COMMON_TERMS),
    ]
    return np.unique(np.array([row.term for row in selected], np.int64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_factors: int = FACTORS,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels``, a DataFrame with ``doc_id`` and ``toxic`` columns.

    Up to ``max_examples`` labelled documents are sampled by id hash, and only their features for
    the selected terms are collected to the driver. Null labels and null ids are dropped, and an id
    with conflicting labels counts as toxic. If either class is missing, the model predicts a
    constant score, which is below 0.5 unless all examples are toxic.
    """
    examples, n_examples, n_toxic = _sample_examples(docs, labels, max_examples)
    terms = _select_terms(examples, n_examples, n_toxic)

    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _extract_features(batch["text"], terms)
        result = batch.select(["doc_id", "toxic"])
        result = result.append_column(
            "features", to_list_array(rows.features, rows.offsets)
        )
        return result.append_column("values", to_list_array(rows.values, rows.offsets))

    schema = "doc_id bigint, toxic boolean, features array<int>, values array<float>"
    # Deduplicate by id so that the sample size limit holds even when ids repeat.
    min_example = F.min(struct("toxic", "features", "values")).alias("example")
    deduplicated = (
        map_texts(examples, featurize, schema).groupBy("doc_id").agg(min_example)
    )
    table = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    features, offsets = flatten_values(table["features"].combine_chunks())
    rows = SparseRows(
        features, flatten_values(table["values"].combine_chunks())[0], offsets
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows, table["toxic"].to_numpy(), len(terms), n_factors
        ),
    )
