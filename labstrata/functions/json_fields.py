"""Extract fields from schemaless JSON, using variants to distinguish missing fields from nulls."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_replace,
    rlike,
    try_parse_json,
    when,
)

# Captures the text since the previous match, then the next number outside a string literal.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. Spark rejects this valid JSON by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(json_col: str) -> Column:
    """Check whether the column contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by its checksum, and is valid only if the second element is that checksum.
    """
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    return expr(
        f"try_variant_get({wrapped}, '$[1]', 'bigint') <=> xxhash64({json_col})"
    )


def is_json_object(json_col: str) -> Column:
    """Check whether the column contains exactly one JSON object."""
    return is_json(json_col) & rlike(json_col, lit(r"^\s*\{"))


def parse_object(json_col: str) -> Column:
    """Parse the column as a variant, returning null if it is not a JSON object."""
    return when(is_json_object(json_col), try_parse_json(json_col))


def parse_numbers_as_strings(json_col: str) -> Column:
    """Parse valid JSON as a variant with numbers as strings, preserving formats like ``80.0``."""
    return try_parse_json(regexp_replace(json_col, _NEXT_NUMBER, '$1"$2"'))


def object_size(variant_col: str, path: str) -> Column:
    """Return the number of fields in the object at ``path``, or -1 if there is no object."""
    fields = f"try_variant_get({variant_col}, '{path}', 'map<string, variant>')"
    return expr(f"coalesce(array_size(map_keys({fields})), -1)")


def get_string_field(variant_col: str, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    value = f"try_variant_get({variant_col}, '{path}')"
    return expr(
        f"CASE schema_of_variant({value}) WHEN 'STRING' THEN CAST({value} AS string) END"
    )


def get_typed_field(variant_col: str, path: str, data_type: str) -> Column:
    """Cast the value at ``path`` to ``data_type``, returning null if missing, null or invalid."""
    return expr(
        f"try_cast(try_variant_get({variant_col}, '{path}', 'string') AS {data_type})"
    )


def get_json_field(json_col: str, path: str, absent: str) -> Column:
    """Return the value at ``path`` in valid JSON as JSON text, or ``absent`` if it is missing."""
    value = f"try_variant_get(try_parse_json({json_col}), '{path}')"
    return coalesce(expr(f"to_json({value})"), lit(absent))


def get_staging_text(
    json_col: str, variant_col: str, path: str, absent: str = ""
) -> Column:
    """Return the value at ``path`` in the string format used by the event staging tables.

    Strings are unchanged, null is 'None', booleans are 'True' and 'False', and anything else is
    its JSON text. ``variant_col`` names a column produced by ``parse_numbers_as_strings(json_col)``.
    """
    value = f"try_variant_get({variant_col}, '{path}')"
    rendered = expr(f"""CASE schema_of_variant({value})
              WHEN 'STRING' THEN CAST({value} AS string)
              WHEN 'VOID' THEN 'None'
              WHEN 'BOOLEAN' THEN if(CAST({value} AS boolean), 'True', 'False')
              ELSE get_json_object({json_col}, '{path}')
            END""")
    return coalesce(rendered, lit(absent))
