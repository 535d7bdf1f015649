"""Word splitting, batch encoding and transducer-backed BPE, checked against Hugging Face tokenizers."""

import sys
from collections import Counter
from functools import partial
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labstrata.llm import bpe, tokenizing
from labstrata.llm.merges import Vocabulary
from labstrata.llm.pretokens import WordSplitter
from labstrata.llm.queries import bpe_round_trip
from labstrata.llm.tokenizing import BatchEncoder, get_tokenizer_path
from labstrata.llm.transducer import Transducer, compile_lexicon
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df, values

TEXT_FRAGMENTS = [
    *" '\n\t\xa0\x85\x1c\x00stmdrevlA1²!é中",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXT_FRAGMENTS += [
    "endoftext",
    " the",
    "aaaa",
    "\N{ALIEN MONSTER}",
    "\N{COMBINING ACUTE ACCENT}",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder(definition):
    return BatchEncoder(definition)


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def build_transducer(lexicon):
        path = tmp_path_factory.mktemp("lexicon") / "words.fst"
        path.write_bytes(compile_lexicon(lexicon))
        return Transducer(str(path))

    return build_transducer


@pytest.fixture(scope="module")
def through_lexicon(tokenizer, vocabulary, mapped, ids_of):
    lexicon = mapped(
        {word.encode(): ids_of(word) for word in ["<|endoftext|>", " the", "s", " é"]}
    )
    encode_words = partial(bpe._encode_words, lexicon, vocabulary)
    return partial(WordSplitter(tokenizer).encode, encode_words=encode_words)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXT_BATCH_STRATEGY)
def test_both_encoders_match_reference(texts, encoder, through_lexicon, ids_of):
    batch = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert encoder.encode(batch).to_pylist() == list(map(ids_of, texts))
    assert through_lexicon(batch).to_pylist() == list(map(ids_of, texts))


def test_special_token_does_not_span_text_boundaries(encoder, ids_of):
    texts = ["a <|endof", "text|> b", "it'", "s"]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_unicode_splitting_matches_reference(through_lexicon, ids_of):
    code_points = [
        *range(0x300),
        *range(0x300, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 211),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}"
        for code_point in code_points
    )
    assert through_lexicon(pa.array([text])).to_pylist() == [ids_of(text)]


def test_merge_matches_reference_for_any_word_length(vocabulary, ids_of):
    rng = Random(0)
    words = [
        "".join(rng.choices("aeinrst", k=size)) for size in [*range(1, 70), 20_000]
    ]
    words += [char * size for char in "a-0" for size in (47, 48, 49, 1001)]
    assert vocabulary.merge(pa.array(words, pa.binary())).to_pylist() == list(
        map(ids_of, words)
    )


def test_unspaced_scripts_merge_in_short_segments_and_match_reference(
    vocabulary, ids_of, monkeypatch
):
    rng = Random(0)
    han = range(0x4E00, 0x9FA5)
    kana = range(0x3041, 0x3097)
    thai = range(0x0E01, 0x0E2F)
    words = [
        "".join(map(chr, rng.choices(script, k=20_000))) for script in (han, kana, thai)
    ]
    monkeypatch.setattr(
        vocabulary, "_merge_long", lambda _: pytest.fail("a stretch is long")
    )
    merged = vocabulary.merge(pa.array([word.encode() for word in words]))
    assert merged.to_pylist() == list(map(ids_of, words))


def test_full_cache_does_not_affect_token_ids(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_CACHED_WORDS", 50)
    small_cache_encoder = BatchEncoder(definition)
    for text in (generate_text(seed, 30 * seed, 200) for seed in range(5)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            ids_of(text)
        ]


def test_non_byte_level_tokenizer_is_supported_by_encoder_but_rejected_by_splitter():
    path = get_tokenizer_path("word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(path)
    text = "Lower-cased,  and SPACES dropped"
    [ids] = (
        BatchEncoder(Path(path).read_text("utf-8")).encode(pa.array([text])).to_pylist()
    )
    assert ids == word_tokenizer.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="byte-level"):
        WordSplitter(word_tokenizer)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    lexicon=st.dictionaries(
        st.text("ab\x00", max_size=4), st.lists(st.integers(0, 2), max_size=3)
    ),
    asked=st.lists(st.text("abc\x00", max_size=5)),
)
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, asked, mapped):
    words = [*lexicon, *asked]
    transducer = mapped({word.encode(): ids for word, ids in lexicon.items()})
    accepted, ids = transducer.translate(pa.array(words, pa.binary()))
    assert accepted.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_stores_shared_suffix_once(mapped):
    lexicon = {
        bytes([first_byte]) + b"ing": [first_byte, 7] for first_byte in range(100)
    }
    assert mapped(lexicon).arc_count == 100 + len("ing") + 1


def test_round_trip_handles_edge_cases(spark, ids_of, tmp_path):
    rows = [
        (1, "It's <|endoftext|>  twice <|endoftext|>\n"),
        (2, generate_text(0, 60_000)),
        *EDGE_CASE_ROWS,
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def compute_token_count_and_digests(text):
        payloads = (",".join(map(str, ids_of(text))), text or "")
        return len(ids_of(text)), *(
            sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = Counter(
        (doc_id, *compute_token_count_and_digests(text)) for doc_id, text in rows
    )
    assert values(bpe_round_trip(spark, str(tmp_path))) == expected


def test_lexicon_keeps_most_frequent_words_and_is_reusable_across_corpora(
    spark, ids_of
):
    docs_df = create_documents_df(
        spark, [(1, " often" * 9 + " seldom" * 3 + " twice" * 2 + " once")]
    )
    path = bpe.build_lexicon(docs_df, get_tokenizer_path(), most_words=2)
    words = pa.array([b" often", b" seldom", b" twice", b" once"])
    accepted, _ = Transducer(path.removeprefix("file:")).translate(words)
    assert accepted.tolist() == [True, True, False, False]
    [row] = bpe.encode(
        create_documents_df(spark, [(2, "not often")]), get_tokenizer_path(), path
    ).collect()
    assert row.ids == ids_of("not often")


def test_decoding_invalid_ids_matches_reference(spark, tokenizer):
    rng = Random(0)
    id_sequences = [[rng.randrange(300) for _ in range(12)] for _ in range(200)] + [
        [50256, 99_999],
        [],
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 64])]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id bigint, ids array<int>", rows), get_tokenizer_path()
    )
    expected = {
        n: tokenizer.decode(ids, skip_special_tokens=False)
        for n, ids in enumerate(id_sequences)
    }
    assert {row.doc_id: row.text for row in decoded_df.collect()} == expected | {
        -1: "",
        -2: "a",
    }


def test_empty_table_returns_no_rows(spark):
    assert bpe.encode(create_documents_df(spark, []), get_tokenizer_path()).isEmpty()
