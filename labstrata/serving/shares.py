"""Data shares: views that expose a subset of a table's columns and rows to external consumers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from labstrata.serving.views import publish


@dataclass(frozen=True)
class Share:
    """Column- and row-level access rules for one consumer.

    Attributes:
        allow: the only columns to expose; if set, ``deny`` is ignored.
        deny: columns to hide.
        row_filter: a SQL predicate that exposed rows must satisfy; may reference hidden columns.
    """

    name: str
    allow: Sequence[str] | None = None
    deny: Sequence[str] = ()
    row_filter: str = "true"

    def _visible(self, columns: Sequence[str]) -> list[str]:
        """Return the quoted visible columns. Unknown names raise, so a typo cannot leak data."""
        if unknown := sorted({*(self.allow or ()), *self.deny} - set(columns)):
            raise ValueError(f"share {self.name} names unknown columns {unknown}")
        visible_columns = (
            set(columns) - set(self.deny) if self.allow is None else self.allow
        )
        return [f"`{name}`" for name in columns if name in visible_columns]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Apply the row filter and column restrictions to ``df``."""
        return df.filter(self.row_filter).select(*self._visible(df.columns))

    def as_sql(self, query: str, columns: Sequence[str]) -> str:
        """Build SQL that applies the restrictions to ``query``, given its output ``columns``."""
        return f"SELECT {', '.join(self._visible(columns))} FROM ({query}) WHERE {self.row_filter}"


def publish_shares(df: DataFrame, shares: Iterable[Share]) -> dict[str, DataFrame]:
    """Publish each share as the temp view ``share_<name>`` and return the views by share name."""
    return {
        share.name: publish(share.restrict(df), f"share_{share.name}")
        for share in shares
    }
