"""Multi-column cleaning for tables of string columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Null placeholders for CSV files in general and for the lab's manually maintained spreadsheets.
EMPTY_CELL = ("",)
SHEET_PLACEHOLDERS = ("", "_", "__", "-")


def _transform_columns(
    df: DataFrame, columns: Sequence[str], build_sql: Callable[[str], str]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"{build_sql(name)} AS {name}" if name in columns else name
            for name in df.columns
        )
    )


def _is_populated_sql(name: str, placeholders: Sequence[str]) -> str:
    # Generates a third less code than NOT IN, which keeps the code for cleaning a whole sheet
    # under the JVM's method size limit for compilation.
    return f"find_in_set({name}, '{','.join(placeholders)}') = 0"


def _remove_line_breaks_sql(name: str) -> str:
    return f"replace(replace({name}, chr(10)), chr(13))"


def any_populated(
    columns: Sequence[str], placeholders: Sequence[str] = EMPTY_CELL
) -> Column:
    """Return a predicate that is true if any column is neither null nor a placeholder.

    Apply this before transforming the same columns. Given one predicate on many transformed
    columns, the optimizer infers a constraint for every subset of them.
    """
    predicate = " OR ".join(_is_populated_sql(name, placeholders) for name in columns)
    return expr(f"coalesce({predicate}, false)")


def strip_cells(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = EMPTY_CELL
) -> DataFrame:
    """Replace exact placeholder matches with null, then trim whitespace from the other values."""
    return _transform_columns(
        df,
        columns,
        lambda name: f"if({_is_populated_sql(name, placeholders)}, btrim({name}, '{WHITESPACE}'), NULL)",
    )


def remove_line_breaks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove every carriage return and line feed."""
    return _transform_columns(df, columns, _remove_line_breaks_sql)


def clean_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove line breaks, then trim spaces. Used as lighter cleaning for values from services."""
    return _transform_columns(
        df, columns, lambda name: f"trim({_remove_line_breaks_sql(name)})"
    )
