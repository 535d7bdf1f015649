"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """key row start end length score ids words word rule kept rest later cut copy group
    fingerprint label toxic id_range part file""".split()
)

# Null, empty and blank text, special characters, null IDs, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (
        902,
        "\x00 \N{ALIEN MONSTER} İ \N{KELVIN SIGN}\xa0ß \x1c\x85 é\N{COMBINING ACUTE ACCENT}",
    ),
    (None, "a row without an id"),
    (None, None),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id"),
    (904, "and two texts"),
    (2**62 + 1, "a very large id"),
]


def generate_text(seed, n_words, vocab_size=5000):
    """Generate random words, so long repeated passages are unlikely to occur by chance."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_documents_df(spark, rows, num_partitions=3):
    """Create a ``(doc_id, text)`` DataFrame with null ``n_chars`` and conflicting extra columns."""
    docs_df = create_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return docs_df.repartition(num_partitions).withColumns(extra_columns)


def assert_columns_pass_through(docs_df, rows):
    """Assert that collected rows have the input columns and the extra columns are unchanged."""
    assert all(list(row.asDict()) == docs_df.columns for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
