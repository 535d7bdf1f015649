"""Compile read-only JSON filter requests into Spark predicates.

The entries of an object are combined with AND. Each entry is ``"and"`` or ``"or"`` with a list of
objects, ``"not"`` with an object, or a column name with an object mapping operators to operands::

    {"ingest_id": {"isNull": true}, "not": {"size_bytes": {"lessThan": 1000}}}

Operands are always converted to literals, which prevents SQL injection.
"""

import json
import operator
import reprlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from labstrata.functions.times import as_utc, instant

MAX_REQUEST_BYTES = 10000
# Filters up to this depth compile to plain boolean expressions, which allow predicate pushdown.
MAX_TREE_DEPTH = 8

COMPARISONS = {
    "equalTo": operator.eq,
    "notEqualTo": operator.ne,
    "greaterThan": operator.gt,
    "lessThan": operator.lt,
    "greaterThanOrEqualTo": operator.ge,
    "lessThanOrEqualTo": operator.le,
}


class BadRequest(ValueError):
    """Raised when a request is too large, malformed or unsupported."""


def _to_numeric_literal(value: int | Decimal) -> Column:
    """Return an exact literal if the value fits a Spark type, otherwise the nearest double."""
    if isinstance(value, int) and abs(value) < 2**63:
        return lit(value)
    _, digits, exponent = (value := Decimal(value)).as_tuple()
    if max(len(digits), len(digits) + exponent, -exponent) > 38:
        return lit(float(value))
    return lit(Decimal(f"{value:f}"))


def _to_literal(value: object, target_field: StructField) -> Column:
    try:
        match target_field.dataType, value:
            case (BooleanType(), bool()) | (StringType(), str()):
                return lit(value)
            case NumericType(), int() | Decimal() if not isinstance(value, bool):
                return _to_numeric_literal(value)
            case DateType(), str():
                return lit(date.fromisoformat(value).isoformat()).cast("date")
            case TimestampNTZType(), str():
                return instant(as_utc(datetime.fromisoformat(value)))
    except ValueError as error:
        raise BadRequest(f"{target_field.name}: {error}") from error
    raise BadRequest(f"{target_field.name} cannot be compared with {value!r}")


def _build_predicate(
    target_field: StructField, operator_name: str, operand: object
) -> Column:
    column = col(f"`{target_field.name}`")
    if operator_name in COMPARISONS:
        return COMPARISONS[operator_name](column, _to_literal(operand, target_field))
    if operator_name != "isNull":
        raise BadRequest(f"operator {operator_name!r} is not allowed")
    if not isinstance(operand, bool):
        raise BadRequest("isNull takes true or false")
    return column.isNull() if operand else column.isNotNull()


def require_non_empty(
    value: object, expected_type: type[dict] | type[list]
) -> dict | list:
    """Return ``value`` if it is a non-empty ``expected_type``, otherwise raise ``BadRequest``."""
    if not isinstance(value, expected_type) or not value:
        raise BadRequest(
            f"expected a non-empty {expected_type.__name__} instead of {reprlib.repr(value)}"
        )
    return value


@dataclass
class _Group:
    """Predicates and subgroups combined with AND if ``every`` is true, otherwise with OR."""

    every: bool
    tests: list[Column] = field(default_factory=list)
    groups: list["_Group"] = field(default_factory=list)
    height: int = 0


def _normalize_filter(tree: object, schema: StructType) -> _Group:
    """Iteratively push negations down to the leaves and flatten groups with the same operator."""
    all_groups = [_Group(every=True)]

    def get_or_create_group(
        group: _Group, is_conjunction: bool, num_operands: int
    ) -> _Group:
        if num_operands > 1 and is_conjunction != group.every:
            all_groups.append(_Group(is_conjunction))
            group.groups.append(all_groups[-1])
            return all_groups[-1]
        return group

    stack = [(tree, False, all_groups[0])]
    while stack:
        node, negated, group = stack.pop()
        group = get_or_create_group(
            group, not negated, len(require_non_empty(node, dict))
        )
        for name, value in node.items():
            if name == "not":
                stack.append((value, not negated, group))
            elif name in ("and", "or"):
                subgroup = get_or_create_group(
                    group,
                    (name == "and") != negated,
                    len(require_non_empty(value, list)),
                )
                stack += [(branch, negated, subgroup) for branch in value]
            elif name in schema.names:
                predicates = [
                    _build_predicate(schema[name], *entry)
                    for entry in require_non_empty(value, dict).items()
                ]
                subgroup = get_or_create_group(group, not negated, len(predicates))
                subgroup.tests += [
                    ~predicate if negated else predicate for predicate in predicates
                ]
            else:
                raise BadRequest(f"unknown column {name!r}")
    for group in reversed(all_groups):
        group.height = 1 + max(
            (subgroup.height for subgroup in group.groups), default=0
        )
    return all_groups[0]


def _combine_conditions(is_conjunction: bool, conditions: Sequence[Column]) -> Column:
    """Combine conditions as a balanced tree; a chain of hundreds would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(is_conjunction)
    left, right = (
        _combine_conditions(is_conjunction, half)
        for half in (conditions[0::2], conditions[1::2])
    )
    return left & right if is_conjunction else left | right


def _condition(group: _Group) -> Column:
    """Compile a group into a predicate, flattening deep nesting into a single CASE expression."""
    case_expr = None
    while group.height > MAX_TREE_DEPTH:
        *siblings, deepest = sorted(group.groups, key=lambda subgroup: subgroup.height)
        condition = _combine_conditions(
            group.every, [*group.tests, *map(_condition, siblings)]
        ).eqNullSafe(True)
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(condition != group.every, not group.every)
        group = deepest
    remaining_condition = _combine_conditions(
        group.every, [*group.tests, *map(_condition, group.groups)]
    )
    return (
        remaining_condition
        if case_expr is None
        else case_expr.otherwise(remaining_condition)
    )


def parse_request(request: str | Mapping) -> object:
    """Parse a request from a JSON string or a mapping, enforcing the size limit."""
    dump_options = {"ensure_ascii": False, "separators": (",", ":")}
    text = request if isinstance(request, str) else json.dumps(request, **dump_options)
    if len(text.encode()) > MAX_REQUEST_BYTES:
        raise BadRequest(f"a request may have at most {MAX_REQUEST_BYTES} bytes")
    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=lambda digits: int(Decimal(digits))
        )
    except (ValueError, ArithmeticError, RecursionError) as error:
        raise BadRequest(f"the request is not valid JSON: {error}") from error


def compile_filter(tree: object, schema: StructType) -> Column:
    """Validate a parsed filter of any depth and compile it into a predicate."""
    return _condition(_normalize_filter(tree, schema))


def compile_filter_request(request: str | Mapping, schema: StructType) -> Column:
    """Parse and validate a filter-only request and compile it into a predicate."""
    return compile_filter(parse_request(request), schema)


def apply_filter_request(df: DataFrame, request: str | Mapping) -> DataFrame:
    """Return the rows matching the request's filter. Comparisons with null never match."""
    return df.filter(compile_filter_request(request, df.schema))


def apply_filter_requests(
    df: DataFrame, requests: Mapping[str, str | Mapping]
) -> DataFrame:
    """Apply several named requests in one scan, labelling each match with its ``request_name``."""
    match_labels = [
        F.when(compile_filter_request(request, df.schema), name)
        for name, request in requests.items()
    ]
    labelled_df = df.select(explode(array(*match_labels)).alias("request_name"), "*")
    return labelled_df.filter("request_name IS NOT NULL")
