"""String column helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing values in reports, large enough to make any sum with it obviously wrong.
MISSING_SENTINEL = "-999999999999"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the whole string matches `pattern`. Unlike `$`, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate` and gives the same result on ASCII-only strings.
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column) -> Column:
    """Split a string into space-separated words. Null input gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate literals and columns as strings. The result is null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def replace_commas(text: Column) -> Column:
    """Replace commas with semicolons."""
    return F.replace(text, F.lit(","), F.lit(";"))


def escape_tabs_and_newlines(text: Column) -> Column:
    """Replace tabs and newlines with backslash escape sequences."""
    return F.replace(
        F.replace(text, F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n")
    )


def csv_cell(value: Column, absent: str = MISSING_SENTINEL) -> Column:
    """Sanitise a value for unquoted CSV output, replacing null with `absent`."""
    return F.coalesce(
        escape_tabs_and_newlines(replace_commas(value.cast("string"))), F.lit(absent)
    )
