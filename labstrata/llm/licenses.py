"""Licence detection by n-gram diagonal voting, using only built-in Spark functions.

Every word n-gram of every text is hashed and joined to its positions in the templates. Each match
votes for a diagonal: its position in the text minus its position in the template. A verbatim copy
puts all votes on one diagonal, and each inserted or deleted word shifts later votes by one, so
neighbouring diagonals are merged into bands. Each band's span is verified against the template.

Only A to Z are lower-cased; a word is a run of ASCII letters, digits and non-ASCII characters.
Only the matches are shuffled, never the texts.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lag,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from labstrata.llm.corpus import select_keyed_texts
from labstrata.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3
# When merging diagonals, allow one word of drift per this many template words.
WORDS_PER_DRIFT = 8

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_CHARS = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_TEMPLATE_SCHEMA = (
    "number: int, label: string, wording: string, size: int, gram: int, drift: int"
)


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("bigint")


def _tokenize_column(text: Column) -> Column:
    return array_remove(split(translate(text, *_NORMALIZATION_CHARS), " "), "")


def _tokenize_text(text: str) -> list[str]:
    return re.findall("[^ ]+", text.translate(str.maketrans(*_NORMALIZATION_CHARS)))


def _get_ngram_size(template: Template) -> int:
    return min(GRAM_WORDS, len(_tokenize_text(template.text)))


def _build_ngrams(text: str, size: int) -> list[list[str]]:
    words = _tokenize_text(text)
    return [words[start : start + size] for start in range(len(words) - size + 1)]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        num_words, ngram_size = len(_tokenize_text(template.text)), _get_ngram_size(
            template
        )
        if not num_words:
            raise ValueError(f"a template of {template.label} has no words")
        ngrams = _build_ngrams(template.text, ngram_size)
        max_drift = num_words // WORDS_PER_DRIFT if template.coverage < 1 else 0
        required_positions = [
            ngrams.index(ngram) for ngram in _build_ngrams(template.mark, ngram_size)
        ]
        metadata = (
            template_id,
            template.label,
            template.text,
            num_words,
            ngram_size,
            max_drift,
        )
        metadata += (float(template.coverage), required_positions)
        rows += [(metadata, position, words) for position, words in enumerate(ngrams)]
    metadata_type = f"struct<{_TEMPLATE_SCHEMA}, coverage: double, marks: array<int>>"
    ngrams = spark.createDataFrame(
        rows, f"template {metadata_type}, place int, wanted array<string>"
    )
    return ngrams.withColumn("hash", xxhash64("wanted"))


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, ngram_sizes: set[int]
) -> DataFrame:
    """Find template n-grams in the texts, comparing the words too to rule out hash collisions."""
    shifts = range(max(ngram_sizes))
    shifted = (
        F.slice("words", shift + 1, F.size("words")).alias(f"w{shift}")
        for shift in shifts
    )
    word_cols = [col(f"ahead.w{shift}") for shift in shifts]
    hashes = array(*(xxhash64(*word_cols[:size]) for size in sorted(ngram_sizes)))
    return (
        select_keyed_texts(docs)
        .select("key", _tokenize_column(col("text")).alias("words"))
        .select("key", posexplode(arrays_zip(*shifted)).alias("word", "ahead"))
        .select("*", explode(hashes).alias("hash"))
        # Safe to broadcast: the templates are already in memory and do not grow with the corpus.
        .join(broadcast(ngrams), "hash")
        .filter(F.slice(array(*word_cols), 1, F.size("wanted")) == col("wanted"))
        .select("key", "template.number", "place", "word", "template.drift")
    )


def _group_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Group matches by diagonal, then merge diagonals within the allowed drift into bands."""
    diagonals = matches.groupBy(
        "key", "number", "drift", (col("word") - col("place")).alias("diagonal")
    ).agg(collect_set(struct("place", "word")).alias("votes"))
    window = Window.partitionBy("key", "number").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy("key", "number", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


# Greedily chain a band's matches that advance in both template and text, counting covered words.
_ALIGNMENT_EXPR = """aggregate(
    votes,
    named_struct('place', votes[0].place, 'word', votes[0].word, 'covered', template.gram),
    (last, hit) -> if(
        hit.place > last.place AND hit.word > last.word,
        named_struct('place', hit.place, 'word', hit.word, 'covered',
            last.covered + least(template.gram, hit.place - last.place, hit.word - last.word)),
        last))"""


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each text in full and return its verified licence spans, including overlapping ones.

    Each span has ``doc_id``, the source row's ``key``, the template's ``label`` and ``wording``,
    ``first_word`` and ``last_word`` (zero-based) and ``score``, the fraction of the template
    matched in order.

    Null texts, empty texts and an empty table produce no spans. Rows with a null id and different
    texts sharing an id are scanned normally; spans from duplicate rows are reported once.
    Other columns are ignored.
    """
    ngrams = _build_template_ngrams(docs.sparkSession, templates)
    bands = _group_diagonal_bands(
        _find_ngram_matches(docs, ngrams, set(map(_get_ngram_size, templates)))
    )
    template_metadata = ngrams.filter("place = 0").select("template.number", "template")
    return (
        bands.join(broadcast(template_metadata), "number")
        .filter("size(array_except(template.marks, votes.place)) = 0")
        .withColumn("aligned", expr(_ALIGNMENT_EXPR))
        .filter("aligned.covered / template.size >= template.coverage")
        .selectExpr(
            "key.doc_id",
            "key",
            "template.label",
            "template.wording",
            "bigint(votes[0].word) AS first_word",
            "bigint(aligned.word + template.gram - 1) AS last_word",
            "aligned.covered / template.size AS score",
        )
    )
