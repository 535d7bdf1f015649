"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

A credential consists of an identifier, a secret and an endpoint. Strong matches are recognisable on
their own and are always reported. Weak matches, such as a short password, a username or a URL, are
reported only when an interval join finds a complementary part (a partner) nearby in the same scope.
A scope is a paragraph or a configuration file section. Only offsets are shuffled, never the secrets
themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from labstrata.llm.corpus import (
    select_keyed_texts,
    sanitize_text,
    join_findings,
    with_text,
)
from labstrata.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PARTNER_DISTANCE = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that detects one kind of credential part.

    Group 1 of ``pattern`` captures the part and must end where the full match ends. Matches are
    leftmost and non-overlapping; those with a capture shorter than ``shortest`` are then dropped.
    ``partners`` lists the roles a secret can link to. ``hints`` is a substring prefilter: every
    match must contain at least one hint, so the regex is skipped for texts that contain none.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1
    weak: bool = False
    partners: tuple[str, ...] = ()
    hints: tuple[str, ...] = ("",)

    def occurs(self) -> Column:
        """Return whether the pattern matches anywhere in the ``text`` column."""
        text = col("text")
        return reduce(or_, map(text.contains, self.hints)) & text.rlike(self.pattern)


def _make_assignment_rule(
    kind: str, role: str, name_pattern: str, value_pattern: str, **options
) -> DetectionRule:
    """Build a rule for ``name=value`` or ``name: value``, matching the name case-insensitively."""
    pattern = rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return DetectionRule(kind, role, pattern, hints=(":", "="), **options)


_VALUE = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/]"
_PARTNER_ROLES = (IDENTIFIER, ENDPOINT)
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = r"\b(?:user(?:_?name|_?id)?|login|uid)|client_?id|key_?id"
_OPAQUE_TOKEN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))"
    rf"(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*[0-9+/])({_BASE64}+)"
)
_SHORT_VALUE = rf"""(?!{_VALUE}{{12}})[^\s"',;]{{4,}}"""
_ADDRESS = r"[\w.-]{3,}(?::\d+)?"

# High-confidence rules whose matches are always reported.
STRONG_RULES = (
    _make_assignment_rule(
        "assign",
        SECRET,
        _SECRET_NAMES,
        f"{_VALUE}+",
        shortest=12,
        partners=_PARTNER_ROLES,
    ),
    DetectionRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", hints=("AKIA",)),
    DetectionRule("hex", SECRET, "([0-9a-f]{16,})", partners=(IDENTIFIER,)),
)

# Low-confidence rules whose matches are reported only when linked to a partner.
WEAK_RULES = tuple(
    replace(rule, weak=True)
    for rule in (
        _make_assignment_rule(
            "password",
            SECRET,
            f"{_SECRET_NAMES}|pwd",
            _SHORT_VALUE,
            partners=_PARTNER_ROLES,
        ),
        DetectionRule("opaque", SECRET, _OPAQUE_TOKEN, partners=(IDENTIFIER,)),
        DetectionRule(
            "userinfo",
            SECRET,
            r"://[^\s/:@]*:([^\s/@]+)(?=@)",
            partners=_PARTNER_ROLES,
            hints=("://",),
        ),
        _make_assignment_rule("account", IDENTIFIER, _ACCOUNT_NAMES, r"[\w.@-]{3,}"),
        DetectionRule(
            "url", ENDPOINT, rf"://(?:[^\s/@]*@)?({_ADDRESS})", hints=("://",)
        ),
        _make_assignment_rule(
            "host", ENDPOINT, "host(?:name)?|server|endpoint", rf"(?!\w+://){_ADDRESS}"
        ),
    )
)

RULES = (*STRONG_RULES, *WEAK_RULES)

# Scopes are delimited by a blank line, a section header or a document separator.
_SCOPE_BREAK = DetectionRule("break", "", r"(\n)(?=[\x20\t\r]*\n|\[|---)", weak=True)


def _lookup_by_rule(values: Sequence[object]) -> Column:
    """Return the element of ``values`` at each row's ``rule`` index."""
    return array(*map(lit, values))[col("rule")]


def _extract_matches(rule_index: int, rule: DetectionRule) -> Column:
    """Return each match's length, capture length and end relative to the previous match's end."""
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), 1).alias("part"),
    )
    matches = transform(
        segments,
        lambda segment, ordinal: struct(
            lit(rule_index).alias("rule"),
            ordinal.alias("ordinal"),
            (length(segment.gap) + length(segment.match)).alias("advance"),
            length(segment.match).alias("match_length"),
            length(segment.part).alias("length"),
        ),
    )
    return when(rule.occurs(), matches).otherwise(array())


def _find_candidates(docs_df: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return ``key``, ``scope``, ``rule``, ``start``, ``end`` and ``match_start`` per candidate."""
    all_rules = [*rules, _SCOPE_BREAK]
    # Weak identifiers and endpoints must link to a secret, so skip texts that contain only those.
    may_have_findings = reduce(
        or_, (r.occurs() for r in rules if r.role == SECRET or not r.weak)
    )
    matches_df = (
        select_keyed_texts(docs_df)
        .filter(may_have_findings)
        .select(
            "key",
            inline(
                concat(
                    *(
                        _extract_matches(*indexed_rule)
                        for indexed_rule in enumerate(all_rules)
                    )
                )
            ),
        )
        .filter("advance IS NOT NULL")
        .distinct()
        .repartition("key")
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "rule").orderBy("ordinal")
    )
    is_scope_break = col("rule") == len(rules)
    return (
        matches_df.withColumn("end", end_offset)
        .filter(col("length") >= _lookup_by_rule([rule.shortest for rule in all_rules]))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_scope_break).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(~is_scope_break)
        .withColumn("match_start", col("end") - col("match_length"))
        .select("key", "scope", "rule", "start", "end", "match_start")
    )


def _link_partners(
    candidates_df: DataFrame, rules: Sequence[DetectionRule], max_distance: int
) -> DataFrame:
    """Interval-join secrets to their partners and return each link in both directions.

    Offsets are grouped into bins of ``max_distance`` characters, so each candidate is compared only
    with nearby ones, regardless of how many are in its scope.
    """

    def explode_bins(df: DataFrame, margin: int, alias: str) -> DataFrame:
        bins = expr(
            f"sequence((start - {margin}) div {max_distance}, (end + {margin}) div {max_distance})"
        )
        span = struct("rule", "start", "end").alias(alias)
        return df.select("key", "scope", explode(bins).alias("bin"), span, "roles")

    role = _lookup_by_rule([rule.role for rule in rules])
    partner_roles = _lookup_by_rule([list(rule.partners) for rule in rules])
    secrets_df = explode_bins(
        candidates_df.filter(role == SECRET).withColumn("roles", partner_roles),
        max_distance,
        "secret",
    )
    partners_df = explode_bins(
        candidates_df.filter(role != SECRET).withColumn("roles", role), 0, "other"
    )
    distance = expr("greatest(other.start - secret.end, secret.start - other.end)")
    return (
        secrets_df.join(
            partners_df.withColumnRenamed("roles", "role"), ["key", "scope", "bin"]
        )
        .filter("array_contains(roles, role)")
        .filter(distance.between(0, max_distance))
        .selectExpr(
            "key",
            "stack(2, secret, other.start, other, secret.start) AS (part, partner)",
        )
        .groupBy("key", "part.rule", "part.start")
        .agg(sort_array(collect_set("partner")).alias("partner_starts"))
    )


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    max_distance: int = MAX_PARTNER_DISTANCE,
) -> DataFrame:
    """Scan full texts for strong matches, plus weak ones with a partner within ``max_distance``.

    Each span has ``doc_id``, the source row's ``key``, ``rule`` (an index into ``rules``),
    ``kind``, ``role``, ``scope``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), ``partner_starts`` (start offsets of linked spans, or null) and ``match_start``
    (start offset of the full regex match, which for an assignment is at the name). Spans of
    different kinds may overlap or coincide.

    Null texts, empty texts and empty input produce no spans. Rows with null ids and different texts
    that share an id are scanned normally; spans from duplicate rows are deduplicated. Other columns
    are ignored.
    """
    candidates_df = materialize(_find_candidates(docs_df, rules), "credential-parts")
    return (
        candidates_df.join(
            _link_partners(candidates_df, rules, max_distance),
            ["key", "rule", "start"],
            "left",
        )
        .filter(
            isnotnull("partner_starts")
            | ~_lookup_by_rule([rule.weak for rule in rules])
        )
        .select(
            "key.doc_id",
            "key",
            "rule",
            _lookup_by_rule([rule.kind for rule in rules]).alias("kind"),
            _lookup_by_rule([rule.role for rule in rules]).alias("role"),
            *("scope", "start", "end", "partner_starts", "match_start"),
        )
    )


def _get_unredacted_ranges(spans_df: DataFrame) -> DataFrame:
    """Return the ranges before and between spans, and the trailing text's offset, per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_expr = "struct(coalesce(reached, 0) AS start, start AS end)"
    return (
        spans_df.withColumn("reached", prev_max_end)
        .withColumn("stretch", expr(f"if(reached >= start, NULL, {gap_expr})"))
        .groupBy("key")
        .agg(
            sort_array(collect_list("stretch")).alias("kept"),
            F.max("end").alias("rest"),
        )
    )


def redact_secrets(docs_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every reported secret and identifier in ``docs_df`` with ``mask``.

    Overlapping or adjacent spans share one mask; endpoints are not redacted. ``n_chars``, if
    present, is updated when the text changes. All rows are preserved, and rows without findings are
    unchanged, including those with null text. Rows with null or duplicate ids are each redacted
    based on their own text. Other columns pass through.
    """
    spans_df = find_secrets(docs_df).filter(col("role") != ENDPOINT)

    def apply_mask(characters: Column) -> Column:
        unredacted_segments = transform(
            "kept", lambda gap: F.slice(characters, gap.start + 1, gap.end - gap.start)
        )
        segments = array_append(
            unredacted_segments, F.slice(characters, col("rest") + 1, size(characters))
        )
        return array_join(
            transform(segments, lambda segment: array_join(segment, "")), mask
        )

    # Split once to keep this linear; each substring call would rescan code points from the start.
    redacted_text = transform(
        array(split(sanitize_text(col("row.text")), "")), apply_mask
    )[0]
    joined_df = join_findings(docs_df, _get_unredacted_ranges(spans_df)).select(
        "row", when(isnotnull("rest"), redacted_text).alias("masked")
    )
    redacted_row = with_text(col("row"), col("masked"), docs_df.columns)
    output_row = when(isnotnull("masked"), redacted_row).otherwise(col("row"))
    return joined_df.select(output_row.alias("row")).select("row.*")
