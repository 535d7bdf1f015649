"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from labstrata.llm.credentials import (
    MASK,
    MAX_PARTNER_DISTANCE,
    find_secrets,
    redact_secrets,
)
from labstrata.llm.queries import secret_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_documents_df,
    generate_text,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUpForTheTest/0123456789+MADEUPnotREAL"[:40]
HEX_DIGITS = "0123456789abcdef"

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def expected_strong_summary(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(span[2] for span in spans)
    return (
        doc_id,
        *(counts[kind] for kind in STRONG_PATTERNS),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_report_matches_regex_reference_for_strong_patterns(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "x" * 6,
        HEX_DIGITS,
    ]
    fragments += [
        "\N{ALIEN MONSTER}",
        "ab",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:17],
        "to\N{KELVIN SIGN}en",
        " = ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(200)]
    rows += [
        (200, "token=secret: abcdefghijklmnop"),
        (201, f"{generate_text(1, 50_000)} é {HEX_DIGITS}"),
    ]
    rows += [
        (202, f"{HEX_DIGITS} {FAKE_ACCESS_KEY_ID} " * 3000),
        *[(203, f"a {HEX_DIGITS} b {HEX_DIGITS}")] * 2,
        (None, FAKE_ACCESS_KEY_ID),
    ]
    rows += EDGE_CASE_ROWS
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = secret_report(spark, str(tmp_path))
    report_rows = report_df.collect()
    assert Counter(row[:5] for row in report_rows) == Counter(
        expected_strong_summary(*row) for row in rows
    )
    assert all(row.spans.count("hex:") == row.n_hex for row in report_rows)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'\N{ALIEN MONSTER} my_Token = "{HEX_DIGITS}"')]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    [report_row] = secret_report(spark, str(tmp_path)).collect()
    assert report_row.spans == "assign:5:30,hex:14:30"
    assert report_row.base_sha256 == sha256(report_row.spans.encode()).hexdigest()


LINKED_CREDENTIAL_CASES = {
    "user=alice password=hunter2": {("account", "alice"), ("password", "hunter2")},
    "host: db.example:5432\npwd: hunter2": {
        ("host", "db.example:5432"),
        ("password", "hunter2"),
    },
    "postgres://app:hunter2@db.example/x": {
        ("userinfo", "hunter2"),
        ("url", "db.example"),
    },
    f"{FAKE_SECRET_KEY} goes with {FAKE_ACCESS_KEY_ID}": {
        ("opaque", FAKE_SECRET_KEY),
        ("access", FAKE_ACCESS_KEY_ID),
    },
    f"{FAKE_ACCESS_KEY_ID}{' ' * MAX_PARTNER_DISTANCE}{FAKE_SECRET_KEY}": {
        ("opaque", FAKE_SECRET_KEY),
        ("access", FAKE_ACCESS_KEY_ID),
    },
    f"login=ann {HEX_DIGITS * 99} uid=bob": {
        ("account", "ann"),
        ("hex", HEX_DIGITS * 99),
        ("account", "bob"),
    },
}
UNLINKED_CREDENTIAL_CASES = {
    "password=hunter2": set(),
    FAKE_SECRET_KEY: set(),
    "user=alice at https://example.org": set(),
    "password=hunter2 pwd=hunter3": set(),
    "user=alice\n \npassword=hunter2": set(),
    "user=alice\n[other]\npassword=hunter2": set(),
    f"{FAKE_ACCESS_KEY_ID}{' ' * (MAX_PARTNER_DISTANCE + 1)}{FAKE_SECRET_KEY}": {
        ("access", FAKE_ACCESS_KEY_ID)
    },
    f"https://example.org/commit/{HEX_DIGITS}": {("hex", HEX_DIGITS)},
}


@pytest.fixture(scope="module")
def spans(spark):
    texts = [*LINKED_CREDENTIAL_CASES, *UNLINKED_CREDENTIAL_CASES]
    matches = find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    return {
        text: [s for s in matches if s.doc_id == doc_id]
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("text", LINKED_CREDENTIAL_CASES, ids=lambda text: text[:30])
def test_reports_weak_matches_near_complementary_match(text, spans):
    assert {
        (span.kind, text[span.start : span.end]) for span in spans[text]
    } == LINKED_CREDENTIAL_CASES[text]
    starts = {span.start for span in spans[text]}
    assert all(
        span.partner_starts and set(span.partner_starts) < starts
        for span in spans[text]
    )


@pytest.mark.parametrize("text", UNLINKED_CREDENTIAL_CASES, ids=lambda text: text[:30])
def test_ignores_unpaired_distant_or_out_of_scope_weak_matches(text, spans):
    assert {
        (span.kind, text[span.start : span.end]) for span in spans[text]
    } == UNLINKED_CREDENTIAL_CASES[text]


def test_redaction_masks_only_secrets(spark, capsys):
    cases = [
        (
            1,
            f'\N{ALIEN MONSTER} token = "{HEX_DIGITS}" é',
            f'\N{ALIEN MONSTER} token = "{MASK}" é',
        ),
        (2, f"{FAKE_ACCESS_KEY_ID} and {HEX_DIGITS}", f"{MASK} and {MASK}"),
        (3, "host=db.example pwd=hunter2", f"host=db.example pwd={MASK}"),
        (4, f"secret=x{HEX_DIGITS}-{FAKE_ACCESS_KEY_ID}!", f"secret={MASK}!"),
        (5, f"{HEX_DIGITS} x " * 5000, f"{MASK} x " * 5000),
        *[(6, f"twice {HEX_DIGITS}", f"twice {MASK}")] * 2,
        (6, f"{HEX_DIGITS} once", f"{MASK} once"),
        (None, f"no id {HEX_DIGITS}", f"no id {MASK}"),
    ]
    docs_df = create_documents_df(
        spark, [*(case[:2] for case in cases), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(docs_df)
    rows = redacted_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        [
            *((doc_id, masked, len(masked)) for doc_id, _, masked in cases),
            *((*r, None) for r in EDGE_CASE_ROWS),
        ]
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert_columns_pass_through(docs_df, rows)
    redacted_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(create_documents_df(spark, [])).isEmpty()
