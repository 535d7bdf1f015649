"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct
from xxhash import xxh64_digest

from labstrata.llm.corpus import KEY_TYPE, select_keyed_rows, select_keyed_texts
from labstrata.llm.hamming import find_spanning_edges
from labstrata.llm.tasks import map_texts, checkpoint_to_scratch
from labstrata.llm.words import Words
from labstrata.operators.graph import connected_components
from labstrata.operators.joins import lookup, matching, prefilter_by_keys

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
SHINGLES_PER_STEP = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint of bits set in over half of the shingles' XXH64 hashes.

    Only A to Z are lower-cased. A text shorter than one shingle counts as a single shingle, and a
    text with no words hashes to 0.
    """
    words = Words(text.lower())
    shingle_size = max(min(shingle_words, len(words)), 1)
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, num_shingles, SHINGLES_PER_STEP):
        starts = np.arange(
            batch_start, min(batch_start + SHINGLES_PER_STEP, num_shingles)
        )
        hashes = b"".join(
            map(xxh64_digest, words.windows(starts, shingle_size), repeat(SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, most_bits: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, self-joining only distinct hashes."""

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        values = pa.array([simhash(text, shingle_words) for text in texts], pa.int64())
        return pa.record_batch({"key": batch["key"], "fingerprint": values})

    hashed = map_texts(
        select_keyed_texts(docs),
        fingerprint_batch,
        f"key {KEY_TYPE}, fingerprint bigint",
    )
    fingerprints = checkpoint_to_scratch(hashed, "simhashes")
    distinct_fingerprints = checkpoint_to_scratch(
        fingerprints.select("fingerprint").distinct(), "distinct-simhashes"
    )
    edges = checkpoint_to_scratch(
        find_spanning_edges(distinct_fingerprints, most_bits), "simhash-links"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    return lookup(fingerprints, components, ["fingerprint"]).select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components, where an edge joins full-text fingerprints with a Hamming
    distance of at most ``most_bits``. Null and empty texts have fingerprint 0 and match normally.
    Each input row produces one output row, even with a null or duplicate id; ``component_id`` is
    null only if every id in the group is null. Other columns are ignored, and an empty table
    produces no rows.
    """
    assignments = _assign_duplicate_groups(docs, shingle_words, most_bits).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(assignments, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    exact duplicates are reduced to one row. Null and empty texts form one group.
    """
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, most_bits)
        .groupBy("group", "key")
        .count()
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key", "count")).alias("first")
    canonical_keys = checkpoint_to_scratch(
        key_counts.groupBy("group").agg(min_key).select("first.key", "first.count"),
        "kept",
    )

    keyed_rows = select_keyed_rows(docs)
    duplicate_keys = canonical_keys.filter("count > 1")
    deduplicated = matching(
        keyed_rows, canonical_keys.filter("count = 1"), ["key"], unique=True
    )
    if not duplicate_keys.isEmpty():
        # Exact duplicates share a key, so each task deduplicates locally before the shuffle.
        deduplicated = deduplicated.union(
            prefilter_by_keys(keyed_rows, duplicate_keys, ["key"]).dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")
