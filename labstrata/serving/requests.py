"""Query published marts with filtering, column selection, sorting and pagination.

::

    {"mart": "fastq", "filter": {"format": {"equalTo": "gz"}}, "columns": ["bucket", "object_key"],
     "order": ["-size_bytes", "object_key"], "offset": 100, "size": 50}

Only ``mart`` is required. Prefix an ``order`` column with a minus sign to sort it descending.
Nulls sort last when ascending and first when descending.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from labstrata.operators.ranking import with_row_numbers
from labstrata.serving.filters import (
    BadRequest,
    require_non_empty,
    compile_filter,
    parse_request,
)

REQUEST_FIELDS = {"mart", "filter", "columns", "order", "offset", "size"}


class Page(NamedTuple):
    """One page of sorted rows, with the total row count of the result set."""

    rows: DataFrame
    total_count: int


@dataclass(frozen=True)
class ResultSet:
    """Request results, sorted once and materialized so that fetching any page is a cheap scan.

    ``numbered`` holds the selected columns and a consecutive, 1-based ``row_position``.
    """

    numbered: DataFrame
    total_count: int

    def page(self, offset: int = 0, size: int | None = None) -> Page:
        """Return up to ``size`` rows after skipping ``offset`` rows. Defaults to all rows."""
        size = self.total_count if size is None else size
        if any(type(value) is not int or value < 0 for value in (offset, size)):
            raise BadRequest("offset and size must be whole numbers from 0 on")
        start, end = (min(bound, self.total_count) for bound in (offset, offset + size))
        page_df = self.numbered.filter(col("row_position").between(start + 1, end))
        return Page(
            page_df.orderBy("row_position").drop("row_position"), self.total_count
        )


def _known(names: object, allowed: Sequence[str], kind: str) -> list[str]:
    if unknown := [
        name for name in require_non_empty(names, list) if name not in allowed
    ]:
        raise BadRequest(f"unknown {kind} {unknown[0]!r}")
    return list(dict.fromkeys(names))


def _parse_sort_key(key: str) -> Column:
    return desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)


def _validate_request(request: str | Mapping) -> dict:
    fields = require_non_empty(parse_request(request), dict)
    _known(list(fields), list(REQUEST_FIELDS), "field")
    return fields


def execute_request(
    mart_readers: Mapping[str, Callable[[], DataFrame]], request: str | Mapping
) -> ResultSet:
    """Validate a request (JSON string or mapping) and execute it against ``mart_readers``."""
    fields = _validate_request(request)
    df = mart_readers[_known([fields.get("mart")], list(mart_readers), "mart")[0]]()
    selected_columns = _known(fields.get("columns", df.columns), df.columns, "column")
    allowed_sort_keys = [sign + name for name in df.columns for sign in ("", "-")]
    sort_keys = _known(
        fields.get("order", selected_columns), allowed_sort_keys, "column"
    )
    if "filter" in fields:
        df = df.filter(compile_filter(fields["filter"], df.schema))
    # Use the selected columns as tie-breakers so pagination is deterministic.
    sort_exprs = [
        _parse_sort_key(key) for key in dict.fromkeys([*sort_keys, *selected_columns])
    ]
    return ResultSet(
        *with_row_numbers(
            df.orderBy(*sort_exprs).select(*selected_columns), "row_position"
        )
    )


def serve_request(
    mart_readers: Mapping[str, Callable[[], DataFrame]], request: str | Mapping
) -> Page:
    """Execute a request and return the page specified by its ``offset`` and ``size``."""
    fields = _validate_request(request)
    return execute_request(mart_readers, request).page(
        fields.get("offset", 0), fields.get("size")
    )
