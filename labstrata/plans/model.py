"""Model definitions that bind a table to its transformation function and inputs.

Inputs are other models or source table names. They are passed to the function as DataFrames,
so every model can be called and tested without a warehouse.
"""

import inspect
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, wraps

from pyspark.sql import DataFrame

from labstrata.plans.load import Load
from labstrata.warehouse import StoredTable, Table

Write = Callable[[StoredTable, DataFrame, str], None]
Compute = Callable[..., DataFrame]

APPEND: Write = StoredTable.append
INSERT_NEW: Write = StoredTable.insert_new
MERGE: Write = StoredTable.merge
REPLACE: Write = StoredTable.replace


def make_partial_merge(*columns: str) -> Write:
    """Create a merge strategy that updates only the given columns on matched rows."""
    return partial(StoredTable.merge, update=columns)


@dataclass(frozen=True, eq=False)
class Model:
    """A warehouse table or view.

    Attributes:
        write: the write strategy for the target table; None for a view.
        is_incremental: whether ``compute`` takes the ``Load`` as its first argument.
        reports: tables of this model's rejected or unparseable rows, loaded along with it.
        news_only: whether incremental loads need only the rows added to input models since the
            last load. Older rows may still be included, and source tables are always read in full.
        shortcut: for a view, an equivalent model that is cheaper when nothing is materialized.
        statement: for a SQL view, a function that builds the query from its input names.
    """

    table: Table
    compute: Compute
    inputs: tuple["Model | str", ...]
    write: Write | None = None
    is_incremental: bool = False
    reports: tuple["Model", ...] = ()
    news_only: bool = False
    shortcut: "Model | None" = None
    statement: Callable[..., str] | None = None

    def __repr__(self) -> str:
        return f"Model({self.name})"

    @property
    def name(self) -> str:
        """The table name."""
        return self.table.name

    @property
    def description(self) -> str:
        """The first line of the ``compute`` function's docstring."""
        return (inspect.getdoc(self.compute) or "").partition("\n")[0]

    @property
    def upstream(self) -> list["Model"]:
        """The direct upstream models, excluding source tables."""
        return [node for node in self.inputs if isinstance(node, Model)]

    def rows(self, load: Load, *inputs: DataFrame) -> DataFrame:
        """Compute the rows for one load and select the table's columns."""
        arguments = (load, *inputs) if self.is_incremental else inputs
        return self.compute(*arguments).selectExpr(*self.table.schema.names)


def incremental(
    table: Table,
    write: Write,
    inputs: Sequence[Model | str],
    reports: Sequence[Model] = (),
    news_only: bool = False,
) -> Callable[[Compute], Model]:
    """Declare an incrementally loaded table."""
    options = {
        "is_incremental": True,
        "reports": tuple(reports),
        "news_only": news_only,
    }
    return lambda compute: Model(table, compute, tuple(inputs), write, **options)


def full_refresh(
    table: Table, inputs: Sequence[Model | str]
) -> Callable[[Compute], Model]:
    """Declare a table that is overwritten on every load."""
    return lambda compute: Model(table, compute, tuple(inputs), REPLACE)


def view(
    table: Table, inputs: Sequence[Model | str], shortcut: Model | None = None
) -> Callable[[Compute], Model]:
    """Declare a view, which is computed whenever it is read."""
    return lambda compute: Model(table, compute, tuple(inputs), shortcut=shortcut)


def sql_view(
    table: Table, inputs: Sequence[Model]
) -> Callable[[Callable[..., str]], Model]:
    """Declare a view in SQL, so that it can also be published to a catalog."""

    def decorator(statement: Callable[..., str]) -> Model:
        @wraps(statement)
        def compute(*dfs: DataFrame) -> DataFrame:
            named_dfs = {f"input_{index}": df for index, df in enumerate(dfs)}
            # Escape literal braces so that they are not treated as format placeholders.
            query = statement(*named_dfs).replace("{", "{{").replace("}", "}}")
            return dfs[0].sparkSession.sql(
                re.sub(r"\binput_\d+\b", r"{\g<0>}", query), **named_dfs
            )

        return Model(table, compute, tuple(inputs), statement=statement)

    return decorator


def with_reports(models: Iterable[Model]) -> list[Model]:
    """Return the models, each followed by its report models."""
    return [table for model in models for table in (model, *model.reports)]


def resolve_lineage(models: Iterable[Model]) -> list[Model]:
    """Return the models and their transitive upstream models in topological order."""
    ordered: dict[Model, None] = {}
    for model in models:
        if model not in ordered:
            ordered.update(dict.fromkeys([*resolve_lineage(model.upstream), model]))
    return list(ordered)
