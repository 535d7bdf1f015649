"""Tests for license detection."""

import re
from collections import Counter

import pytest

from labstrata.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from labstrata.llm.licenses import find_licenses
from labstrata.llm.queries import license_report
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import values

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def tokenize_words(text):
    ascii_lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercased)


def expected_family_summary(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, template.label)
        for template in FAMILY_NAMES
        for phrase in [tokenize_words(template.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), min(starts), max(starts), labels


def test_report_counts_all_license_family_mentions(spark, tmp_path):
    rows = [
        (1, "Licensed under CC BY-NC 4.0, or the MIT_License; (Apache)\nLICENSE"),
        (2, "cc by " * 500 + "cc cc by by"),
        (
            3,
            "GNU General Public; gnu general public licenses, general public license, MİT license",
        ),
        (4, "mit\xa0license émit license cc"),
        (5, f"{generate_text(1, 60_000)} GNU general\x00public LICENSE"),
        *[(6, "MIT License")] * 2,
        (None, "apache license"),
        (None, "by the way: cc by"),
        *EDGE_CASE_ROWS,
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_rows = license_report(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in report_rows) == Counter(
        expected_family_summary(*row) for row in rows
    )
    by_id = {row.doc_id: (row.labels, row.score) for row in report_rows}
    assert by_id[1] == ("apache,cc-by,cc-by-nc,mit", 1.0) and by_id[3] == by_id[-5] == (
        "",
        0.0,
    )


@pytest.fixture(scope="module")
def spans(spark):
    mit_words = NOTICE_TEXT_BY_LABEL["mit"].split()
    third = len(mit_words) // 3
    texts = {
        "verbatim": f"one two three {NOTICE_TEXT_BY_LABEL['mit']} four",
        "edited": " ".join(
            [
                *mit_words[:third],
                "and",
                "forever",
                *mit_words[third : 2 * third],
                *mit_words[-12:],
            ]
        ),
        "twice": f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']}",
        "fragment": " ".join(mit_words[:third]),
        "reordered": " ".join(
            [*mit_words[2 * third :], *mit_words[third : 2 * third], *mit_words[:third]]
        ),
        "scattered": f" {generate_text(2, 50)} ".join(
            " ".join(mit_words[i : i + 8]) for i in range(0, 48, 8)
        ),
        "lesser": NOTICE_TEXT_BY_LABEL["gpl"].replace("GNU", "GNU Lesser"),
    }
    matches = find_licenses(
        create_documents_df(spark, list(enumerate(texts.values())))
    ).collect()
    return {
        name: [s for s in matches if s.doc_id == doc_id]
        for doc_id, name in enumerate(texts)
    }


def test_verbatim_notice_returns_single_span_with_word_offsets(spans):
    [span] = spans["verbatim"]
    last_word = 2 + len(tokenize_words(NOTICE_TEXT_BY_LABEL["mit"]))
    assert (span.label, span.first_word, span.last_word, span.score) == (
        "mit",
        3,
        last_word,
        1,
    )


def test_edited_notice_merges_nearby_alignment_diagonals(spans):
    [span] = spans["edited"]
    assert span.label == "mit" and 0.8 < span.score < 1


def test_adjacent_duplicate_notices_are_not_merged(spans):
    assert [span.score for span in spans["twice"]] == [1, 1]


@pytest.mark.parametrize("name", ["fragment", "reordered", "scattered"])
def test_rejects_partial_notice_matches(name, spans):
    assert not spans[name]


def test_lgpl_notice_is_not_misclassified_as_gpl(spans):
    assert [span.label for span in spans["lesser"]] == ["lgpl"]


def test_custom_templates_accept_any_nonzero_word_count(spark):
    docs_df = create_documents_df(spark, [(1, "under the WTFPL")])
    assert values(find_licenses(docs_df, [Template("w", "wtfpl")]), "first_word") == {
        2: 1
    }
    with pytest.raises(ValueError, match="no words"):
        find_licenses(docs_df, [Template("none", "--")])


def test_empty_input_returns_no_spans(spark):
    assert find_licenses(create_documents_df(spark, [])).isEmpty()
