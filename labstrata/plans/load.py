"""Incremental load context, with helpers for detecting new and changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from labstrata.functions.hashing import packed, unpacked
from labstrata.functions.times import instant
from labstrata.operators.joins import matching, filter_new_keys, without
from labstrata.operators.snapshots import filter_after_watermark
from labstrata.warehouse import StoredTable

LABEL_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Load:
    """Context for a single load of one table.

    Attributes:
        time: the load timestamp, shared by all tables in a build.
        replayed: whether this is a historical load that reads the sources as of ``time``.
        target: the existing target table; None on the initial load.
        news: returns an input model's rows added since the last load; may include older rows.
        member: the table family member that ``stored`` and the watermarks are scoped to, if any.
    """

    time: datetime
    replayed: bool = False
    target: StoredTable | None = None
    news: Callable[..., DataFrame] | None = None
    member: str | None = None

    def of_member(self, member: str) -> "Load":
        """Return a copy of this load scoped to one table family member, with its own watermark."""
        return replace(self, member=member)

    @cached_property
    def stored(self) -> DataFrame | None:
        """The existing rows in the target table; None on the initial load."""
        return self.target and self.target.read(self.member)

    @cached_property
    def mark(self) -> datetime | None:
        """The watermark: the latest stored ``load_datetime``, falling back to the first load time.

        A load that writes no rows does not advance it, so a stalled feed's backlog is not skipped.
        """
        if self.target is None:
            return None
        return self.greatest() or datetime.strptime(
            self.target.summary.first_label, LABEL_FORMAT
        )

    def stamp(self, df: DataFrame, record_source: str | None = None) -> DataFrame:
        """Add the audit columns: ``load_datetime`` and, if provided, ``record_source``."""
        source_cols = {"record_source": lit(record_source)} if record_source else {}
        return df.withColumns({"load_datetime": instant(self.time), **source_cols})

    def greatest(self, column: str = "load_datetime") -> datetime | None:
        """Return the max stored ``column``, the watermark for tables that use source timestamps."""
        if self.target and self.member:
            return self.stored.agg(F.max(column)).first()[0]
        return self.target and self.target.greatest(column)

    def past_mark(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows where ``column`` is after the watermark, or all rows on the initial load."""
        return filter_after_watermark(df, column, self.mark)

    def due(self, df: DataFrame, column: str) -> DataFrame:
        """Apply ``past_mark``, also excluding rows dated after the load time during a replay."""
        if self.replayed:
            df = df.filter(isnull(column) | (col(column) <= instant(self.time)))
        return self.past_mark(df, column)

    def due_once(self, df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
        """Apply ``due`` and exclude rows that were already loaded, for append-only tables.

        A row dated after the load that ingested it would be selected again, so rows are
        anti-joined on ``keys`` against the few stored rows after the watermark.
        """
        df = self.due(df, column)
        max_time = self.greatest(column)
        if max_time is None or max_time <= self.mark:
            return df
        return without(df, self.past_mark(self.stored, column), keys)

    def unstored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose ``keys`` are not yet in the target table."""
        return df if self.stored is None else filter_new_keys(df, self.stored, keys)

    def changed(self, df: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
        """Return all rows for each parent key that has a ``hash_diff`` not yet stored for it."""
        if self.stored is None:
            return df
        version_cols = [*parent_keys, "hash_diff"]
        combined_df = df.selectExpr(*version_cols, "true AS is_new").union(
            self.stored.selectExpr(*version_cols, "false")
        )
        combined_df = combined_df.select(*map(packed, version_cols), "is_new")
        versions_df = combined_df.groupBy(*version_cols).agg(
            expr("every(is_new) AS is_new")
        )
        parents_df = versions_df.filter("is_new").select(*parent_keys).distinct()
        return matching(
            df, parents_df.select(*map(unpacked, parent_keys)), parent_keys, unique=True
        )
