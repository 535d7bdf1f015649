"""Five-stage pipeline that turns raw documents into training sequences.

The stages are toxicity filtering, near-duplicate removal, substring deduplication, secret
redaction and sequence packing. Every stage except the last preserves its input columns, including
extra ones, and empty input produces empty output. Null text is treated as an empty string; see
each operator's docstring for how it handles null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession

from labstrata.llm.corpus import read_table
from labstrata.llm.credentials import redact_secrets
from labstrata.llm.queries import toxicity_model, training_sequences
from labstrata.llm.simhash import drop_near_duplicates
from labstrata.llm.substrings import remove_duplicate_substrings
from labstrata.llm.tasks import checkpoint_to_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5, using a model trained on labelled data in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, most_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of any 20-word span. Documents are kept even if left empty."""
    return remove_duplicate_substrings(docs, window=20)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two lengths up to 2,048, one per row."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
