"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from labstrata.llm import bpe
from labstrata.llm.corpus import select_keyed_texts, read_table, sanitized_text_column
from labstrata.llm.credentials import STRONG_RULES, find_secrets
from labstrata.llm.license_templates import FAMILY_NAMES
from labstrata.llm.licenses import find_licenses, word_count
from labstrata.llm.packing import pack
from labstrata.llm.search import quantize, top_k
from labstrata.llm.simhash import find_near_duplicate_groups
from labstrata.llm.substrings import remove_duplicate_substrings
from labstrata.llm.token_files import read_documents, write_token_files
from labstrata.llm.tokenizing import get_tokenizer_path
from labstrata.llm.toxicity import ToxicityModel, fit_toxicity
from labstrata.session import make_temp_path


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(collect_set(values)), ",")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's licences, and how often and where it names a common licence family."""
    docs = read_table(spark, source_dir, "documents")
    is_family = col("wording").isin([template.text for template in FAMILY_NAMES])
    summary = (
        find_licenses(docs)
        .groupBy("key")
        .agg(
            count_if(is_family).alias("n_base"),
            F.min(when(is_family, col("first_word"))).alias("first_word"),
            F.max(when(is_family, col("first_word"))).alias("last_word"),
            _concat_distinct(when(is_family, col("label"))).alias("base_labels"),
            _concat_distinct(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    return (
        select_keyed_texts(docs)
        .select("key", "key.doc_id", word_count(col("text")).alias("n_words"))
        .join(summary, "key", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .drop("key")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantized inner product."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        col("vec_id").alias("id"), quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("id % 20 = 0"), vectors, k=20).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words removed from each document as 20-word duplicates, and hash the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, source_dir, "documents"), 20, counts="counts"
    )
    normalized_text = trim(
        regexp_replace(sanitized_text_column(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "counts.*", sha2(normalized_text, 256).alias("kept_sha256")
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of its strong-rule matches.

    A strong rule's span covers the full match, so for an assignment it starts at the variable name.
    """
    docs = read_table(spark, source_dir, "documents")
    is_strong = col("rule") < len(STRONG_RULES)
    span = struct("start", "rule", concat_ws(":", "kind", "start", "end").alias("name"))
    counts = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind) for rule in STRONG_RULES
    }

    def concat_sorted_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["name"], ",")

    summary = (
        find_secrets(docs)
        .withColumn(
            "start", when(is_strong, col("match_start")).otherwise(col("start"))
        )
        .groupBy("key")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_sorted_spans(when(is_strong, span)).alias("strong"),
            concat_sorted_spans(span).alias("spans"),
        )
    )
    return (
        select_keyed_texts(docs)
        .join(summary, "key", "left")
        .fillna({**dict.fromkeys(counts, 0), "strong": "", "spans": ""})
        .select(
            "key.doc_id", *counts, sha2("strong", 256).alias("base_sha256"), "spans"
        )
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into sequences of up to 2,048 tokens, with token ids and their checksum."""
    sequences = pack(docs, get_tokenizer_path(), end_id=1, longest=2048)
    return sequences.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "bucket_position", "ids"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each chunk's position in its document and its assigned training sequence."""
    return training_sequences(read_table(spark, source_dir, "documents")).drop("ids")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and report their offsets and checksums."""
    docs = read_table(spark, source_dir, "documents")
    output_dir = make_temp_path(spark, "tokens")
    write_token_files(docs, output_dir, get_tokenizer_path(), end_id=0)
    stored_docs = read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a fifth for evaluation."""
    train_labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, source_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = toxicity_model(spark, source_dir).score(
        read_table(spark, source_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, source_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, most_bits=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, source_dir, "documents")
    return bpe.encode(docs, get_tokenizer_path(), decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
