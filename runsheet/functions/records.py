"""Parse JSON run records without a fixed schema.

A parsed *record* maps each top-level key to a *literal*: a string that preserves both the value's
original text and its JSON type.

    JSON value      literal
    "12.50"         :12.50      (strings are prefixed with a colon)
    12.50           12.50
    true            true
    [1, 2]          [1,2]
    null            null

Unlike an inferred schema, a map distinguishes keys that differ only in case, such as `cpuIOWait`
and `cpuIowait` from different languages. `from_json` alone is not sufficient: it rewrites
36308540.0 as 3.630854E7, cannot distinguish an array from a string with the same text, and ignores
trailing content after the object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.arrays import let
from runsheet.functions.numbers import DECIMAL_SCALE, DECIMAL_PATTERN, to_decimal

_STRING_PREFIX = ":"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Regex fragments for the JSON grammar. Possessive quantifiers keep matching linear on long input.
_SPACE = r"[ \t\r\n]*+"
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_NUMERIC_LITERAL = (
    rf"\A(?:{_STRING_PREFIX}(?={DECIMAL_PATTERN}\z))?+({DECIMAL_PATTERN}{_EXPONENT})\z"
)
_OVERSIZED_EXPONENT = r"[eE][+-]?0*+[0-9]{4}"

# From the end of the previous match, skip keys, brackets and unquoted tokens (group 1) up to the
# next field value that is a string (groups 2 and 3) or number (group 4), at any nesting depth.
_NEXT_SCALAR = (
    rf'\G((?:[^":]++|"{_CHARACTERS}"|:(?!{_SPACE}["0-9-]))*+)'
    rf'(?:(:){_SPACE}"({_CHARACTERS})"|:{_SPACE}({_NUMBER}))'
)


def parse_record(body: Column) -> Column:
    """Parse a string into a record; null unless it is one valid JSON object with unique keys."""
    tagged_json = F.regexp_replace(body, _NEXT_SCALAR, '$1:"$2$3$4"')
    # The sentinel is parsed as the second element only if the object has no trailing content.
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(
        F.lit("["), tagged_json, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )

    def extract_valid_record(parsed: Column) -> Column:
        record = F.get(parsed, 0)
        is_single_object = (F.get(parsed, 1)["seal"] == sentinel) & body.rlike(
            rf"\A{_SPACE}\{{"
        )
        has_unique_keys = F.size(F.array_distinct(F.map_keys(record))) == F.size(record)
        # Type tagging also rewrites nested values, so restore them from the original JSON.
        restored = F.map_zip_with(
            record,
            F.from_json(body, "map<string,string>", _STRICT_JSON_OPTIONS),
            lambda _, literal, original: F.when(is_nested(literal), original).otherwise(
                literal
            ),
        )
        has_nested = F.exists(F.map_values(record), is_nested)
        return F.when(
            is_single_object & has_unique_keys,
            F.when(has_nested, restored).otherwise(record),
        )

    return let(
        F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        extract_valid_record,
    )


def string_literal(value: Column) -> Column:
    """Encode a string as a record literal."""
    return F.concat(F.lit(_STRING_PREFIX), value)


def as_text(literal: Column) -> Column:
    """Return the value's original text, without quotes or the string prefix."""
    return F.substr(literal, F.when(literal.startswith(_STRING_PREFIX), 2).otherwise(1))


def is_nested(literal: Column) -> Column:
    """Check whether the value is a JSON array or object."""
    return literal.startswith("[") | literal.startswith("{")


def as_scalar(literal: Column) -> Column:
    """Return the value's original text, or null if it is nested."""
    return F.when(~is_nested(literal), as_text(literal))


def is_number(literal: Column) -> Column:
    """Check whether the value is a JSON number or a plain decimal string."""
    return F.coalesce(literal.rlike(_NUMERIC_LITERAL), F.lit(False))


def as_decimal(literal: Column, whole_digits: int = 38 - DECIMAL_SCALE) -> Column:
    """Return the value as a decimal, or null if it is not numeric."""
    # Expanding a very large exponent would stall the task, so approximate it as a double first.
    approximate = F.when(
        literal.rlike(_OVERSIZED_EXPONENT), as_double(literal).cast("string")
    )
    return to_decimal(
        approximate.otherwise(F.regexp_extract(literal, _NUMERIC_LITERAL, 1)),
        whole_digits,
    )


def as_double(literal: Column) -> Column:
    """Return the value as a double, or null if it is not numeric."""
    return F.regexp_extract(literal, _NUMERIC_LITERAL, 1).try_cast("double")


def as_whole(literal: Column, data_type: str = "bigint") -> Column:
    """Truncate the value toward zero; null if it is not numeric or overflows `data_type`."""
    return as_decimal(literal).try_cast(data_type)


def all_attributes(record: Column) -> Column:
    """Return all attributes as strings, with nested values as JSON."""
    return F.transform_values(record, lambda _, literal: as_text(literal))


def scalar_attributes(record: Column) -> Column:
    """Return the record's string, number and boolean attributes as strings."""
    return all_attributes(F.map_filter(record, lambda _, literal: ~is_nested(literal)))
