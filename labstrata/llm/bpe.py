"""Byte-level BPE encoding and decoding, using a lexicon of frequent corpus words to encode.

Spark counts words across the corpus and precomputes BPE merges for the most frequent ones. These
are compiled into a minimal finite-state transducer (FST) that every executor downloads and
memory-maps. Encoding looks words up in the FST and falls back to BPE merges only on a miss, so the
token ids exactly match those of the ``tokenizers`` library regardless of the lexicon's contents.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length
from tokenizers import Tokenizer

from labstrata.llm.corpus import select_texts
from labstrata.llm.merges import Vocabulary
from labstrata.llm.pretokens import WordSplitter
from labstrata.llm.tasks import (
    map_texts,
    checkpoint_to_scratch,
    write_shared_file,
    ship_package,
    slice_batches,
)
from labstrata.llm.tokenizing import broadcast_tokenizer
from labstrata.llm.transducer import Transducer, compile_lexicon

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 64
MAX_PENDING_COUNTS = 2**20
ENCODE_BATCH_BYTES = 2**22


@lru_cache(maxsize=1)
def _parse_tokenizer(definition: str) -> tuple[WordSplitter, Vocabulary]:
    return WordSplitter(Tokenizer.from_str(definition)), Vocabulary(definition)


def _sum_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(count_batches).group_by("values", use_threads=False)
    return (
        grouped.aggregate([("counts", "sum")])
        .rename_columns(["word", "count"])
        .to_batches()
    )


def _count_words(
    splitter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, pre-aggregated in a bounded buffer."""
    pending_counts = []
    for batch in slice_batches(batches):
        words, _ = splitter.split(batch["text"])
        pending_counts.append(pa.RecordBatch.from_struct_array(pc.value_counts(words)))
        if sum(map(len, pending_counts)) >= MAX_PENDING_COUNTS:
            yield from _sum_counts(pending_counts)
            pending_counts = []
    if pending_counts:
        yield from _sum_counts(pending_counts)


def build_lexicon(
    docs_df: DataFrame, tokenizer_file: str, most_words: int = MAX_LEXICON_WORDS
) -> str:
    """Compile the most frequent words in ``docs_df`` into a shared file and return its path.

    Collects up to ``most_words`` words of at most ``MAX_LEXICON_WORD_BYTES`` bytes, excluding words
    that occur only once. The lexicon can be reused for any corpus with the same tokenizer file.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    special_tokens = _parse_tokenizer(tokenizer_broadcast.value)[1].specials

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_words(_parse_tokenizer(tokenizer_broadcast.value)[0], batches)

    @arrow_udf("array<int>")
    def apply_merges(words: pa.Array) -> pa.Array:
        return _parse_tokenizer(tokenizer_broadcast.value)[1].merge(words)

    ship_package(spark)
    frequent_words_df = (
        select_texts(docs_df)
        .mapInArrow(count_partition_words, "word binary, count bigint")
        .filter(length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(most_words)
    )
    entries_df = checkpoint_to_scratch(frequent_words_df, "frequent-words").select(
        "word", apply_merges("word")
    )
    lexicon = {bytes(word): token_ids for word, token_ids in entries_df.collect()}
    lexicon |= {token: [token_id] for token, token_id in special_tokens.items()}
    return write_shared_file(spark, "lexicon.fst", compile_lexicon(lexicon))


def _encode_words(
    lexicon: Transducer, vocabulary: Vocabulary, words: pa.Array
) -> pa.ListArray:
    in_lexicon, lexicon_ids = lexicon.translate(words)
    fallback_ids = vocabulary.merge(words.filter(~in_lexicon))
    indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    return pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    lexicon_file: str | None = None,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each full text and return ``doc_id`` and ``ids``, without adding special tokens.

    If ``lexicon_file`` is omitted, a lexicon is built from ``docs_df``. If ``decoded`` is true, the
    ids are decoded into a ``text`` column in the same pass for round-trip validation.

    A special token that appears literally in a text is encoded as its id. Null or empty texts
    produce no ids, and merging takes O(n log n) for a word of any length. Returns one row per input
    row, even for null or duplicate document ids. Other columns are ignored, and empty input
    produces no rows. Tokenizers other than byte-level BPE are rejected.
    """
    spark = docs_df.sparkSession
    lexicon_file = lexicon_file or build_lexicon(docs_df, tokenizer_file)
    spark.sparkContext.addFile(lexicon_file)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        splitter, vocabulary = _parse_tokenizer(tokenizer_broadcast.value)
        lexicon = Transducer(SparkFiles.get(lexicon_file.rpartition("/")[2]))
        token_ids = splitter.encode(
            batch["text"], partial(_encode_words, lexicon, vocabulary)
        )
        encoded_batch = pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
        return (
            encoded_batch.append_column("text", vocabulary.spell(token_ids))
            if decoded
            else encoded_batch
        )

    schema = "doc_id bigint, ids array<int>" + (", text string" if decoded else "")
    return map_texts(select_texts(docs_df), encode_batch, schema, ENCODE_BATCH_BYTES)


def decode(
    encoded_df: DataFrame, tokenizer_file: str, rows_per_slice: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids, unknown ids and null lists decode to an empty string; invalid UTF-8 bytes become
    U+FFFD. Returns one row per input row and ignores other columns.
    """
    tokenizer_broadcast = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, vocabulary = _parse_tokenizer(tokenizer_broadcast.value)
        for batch in batches:
            for offset in range(0, len(batch), rows_per_slice):
                batch_slice = batch.slice(offset, rows_per_slice)
                yield batch_slice.append_column(
                    "text", vocabulary.spell(batch_slice["ids"])
                )

    ship_package(encoded_df.sparkSession)
    typed_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, text string"
    )
