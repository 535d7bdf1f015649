"""Extract lab identifiers from object paths and manually entered ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    split_part,
)

# Regex patterns for lab identifiers.
LIBRARY_ID = r"L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}"
LIBRARY_ID_OR_UNDETERMINED = LIBRARY_ID + "|Undetermined"
PORTAL_RUN_ID = r"\d{8}[a-zA-Z0-9]{8}"
SEQUENCING_RUN_ID = r"(\d{6}|\d{8})_(?:A|LH)\d{5}_\d{4}_[A-Z0-9]{10}"
PORTAL_RUN_FOLDER = f"(?<=/){PORTAL_RUN_ID}(?=/)"
SEQUENCING_RUN_FOLDER = f"(?<=/){SEQUENCING_RUN_ID}(?=/)"
DIRECTORY_PREFIX = r"(?s)^.+[/\\]"
COHORT_FOLDER = r"(?s)(?<=byob-icav2/).+?(?=/)"
ALIAS_MARKER = "topup|rerun"


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def library_id(text: Column | str, pattern: str = LIBRARY_ID) -> Column:
    """Extract the first library id in the text. For an alias, this is the base library id."""
    return extract_first_match(text, pattern)


def extract_library_ids(text: Column | str, pattern: str = LIBRARY_ID) -> Column:
    """Extract the distinct library ids in the text as an array."""
    return array_distinct(regexp_extract_all(text, lit(pattern), lit(0)))


def is_library_alias(text: Column | str) -> Column:
    """Check whether the id refers to a top-up or rerun of another library."""
    return rlike(text, lit(ALIAS_MARKER))


def portal_run_id(path: Column | str) -> Column:
    """Extract the first directory name that matches the workflow run id format."""
    return extract_first_match(path, PORTAL_RUN_FOLDER)


def sequencing_run_id(path: Column | str) -> Column:
    """Extract the first directory name that matches the sequencing run id format."""
    return extract_first_match(path, SEQUENCING_RUN_FOLDER)


def sequencing_run_date(run_id: Column | str) -> Column:
    """Parse the date prefix of a sequencing run id. Two-digit years map to 1970-2069."""
    digits = regexp_extract(run_id, f"^{SEQUENCING_RUN_ID}", 1)
    digits = regexp_replace(digits, r"^[7-9]\d{5}$", "19$0")
    digits = regexp_replace(digits, r"^\d{6}$", "20$0")
    return regexp_replace(
        digits, r"^(?!0000)(\d{4})(\d\d)(\d\d)$", "$1-$2-$3"
    ).try_cast("date")


def cohort_id(path: Column | str) -> Column:
    """Extract the cohort directory name from an analysis path."""
    return extract_first_match(path, COHORT_FOLDER)


def file_name(path: Column | str) -> Column:
    """Strip everything through the last slash or backslash, unless it is the first character."""
    return regexp_replace(path, DIRECTORY_PREFIX, "")


def extract_extension(file_name: Column | str, from_end: int = 1) -> Column:
    """Return the nth dot-separated part from the end of a file name, or '' if out of range."""
    return split_part(file_name, lit("."), lit(-from_end))


def extract_extensions(file_name: Column | str) -> dict[str, Column]:
    """Return a file name's last three dot-separated parts as ``ext1`` (the last) to ``ext3``."""
    return {
        f"ext{position}": extract_extension(file_name, position)
        for position in (1, 2, 3)
    }
