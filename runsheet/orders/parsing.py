"""Parse order export lines, splitting on every comma with no support for quoting.

Lines are validated first and cast to typed columns later, so that orders can be deduplicated in
between while each sale is still a single short string.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.maps import map_of
from runsheet.functions.numbers import (
    DECIMAL_SCALE,
    INTEGER_PATTERN,
    DECIMAL_PATTERN,
    divide_rounded,
    to_decimal,
)
from runsheet.functions.text import matches
from runsheet.operators.rows import with_columns_evaluated_once

HEADER_PREFIX = "Region,Country,"
PRIORITIES = {"L": "Low", "M": "Medium", "H": "High", "C": "Critical"}
MONEY_TYPE = "decimal(18,2)"
MONEY_DIGITS = 16
AMOUNT_DIGITS = 38 - DECIMAL_SCALE
_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_NUMBER_PATTERNS = {"integer": INTEGER_PATTERN, "amount": DECIMAL_PATTERN}
# Amounts used in calculations. The others are passed through as strings of any length.
_COMPUTED_FIELDS = ["revenue", "profit"]

# The fields of a line in file order, as (column name, kind, CSV header).
LINE_SCHEMA = [
    ("region", "text", "Region"),
    ("country", "text", "Country"),
    ("item", "text", "Item Type"),
    ("channel", "text", "Sales Channel"),
    ("priority", "priority", "Order Priority"),
    ("order_date", "date", "Order Date"),
    ("order_id", "integer", "Order ID"),
    ("ship_date", "date", "Ship Date"),
    ("units", "integer", "Units Sold"),
    ("unit_price", "amount", "Unit Price"),
    ("unit_cost", "amount", "Unit Cost"),
    ("revenue", "amount", "Total Revenue"),
    ("cost", "amount", "Total Cost"),
    ("profit", "amount", "Total Profit"),
]
_FIELD_KINDS = {name: kind for name, kind, _ in LINE_SCHEMA}


def classify_lines(
    lines: DataFrame,
    *,
    integers: Sequence[str] = (),
    digits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add `outcome` ('header', 'sale' or the first validation error) and `order_key` to each line.

    Numbers may have any length, and `order_key` is the order id as a string without leading zeros.
    Jobs with typed output pass `integers`, the fields that must fit in 64 bits, and `digits`, the
    maximum digits before the decimal point per amount. Sales over these limits are 'too_large'.
    """
    range_checks = [
        *(_parse_field(name).isNotNull() for name in integers),
        *(
            field_text(name).rlike(rf"\A-?0*+[0-9]{{0,{max_digits}}}(?![0-9])")
            for name, max_digits in (digits or {}).items()
        ),
    ]
    line_pattern = ",".join(
        _NUMBER_PATTERNS.get(kind, "[^,]*+") for kind in _FIELD_KINDS.values()
    )
    has_valid_numbers = F.col("line").rlike(rf"\A{line_pattern}(?:,|\z)")
    outcome = (
        F.when(F.col("line").startswith(HEADER_PREFIX), "header")
        .when(F.size("fields") < len(LINE_SCHEMA), "too_few_fields")
        .when(
            _parse_field("order_date").isNull() | _parse_field("ship_date").isNull(),
            "bad_date",
        )
        .when(~has_valid_numbers, "bad_number")
        .when(~field_text("revenue").rlike("[1-9]"), "zero_revenue")
        .when(~reduce(and_, range_checks, F.lit(True)), "too_large")
        .otherwise("sale")
    )
    order_key = F.regexp_replace(
        field_text("order_id"), r"\A(?:-(?=0+\z)|(-))?0*(?=[0-9])", "$1"
    )
    return with_columns_evaluated_once(
        _split_fields(lines), outcome=outcome, order_key=order_key
    ).drop("fields")


def is_sale() -> Column:
    """Return whether a classified line is a valid sale."""
    return F.col("outcome") == "sale"


def is_invalid_line() -> Column:
    """Return whether a classified line failed validation."""
    return ~F.col("outcome").isin("header", "sale")


def bad_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine."""
    return classified_lines.filter(is_invalid_line()).select(
        "file_name", "line_no", F.col("outcome").alias("fault"), "line"
    )


def sales(classified_lines: DataFrame, *, keep_fields: bool = False) -> DataFrame:
    """Return sales with typed columns, full priority names, `processing_days` and `gross_margin`.

    Set `keep_fields` to retain the raw fields for use with `field_text`.
    """
    profit, revenue = (F.col(name) for name in ("profit", "revenue"))
    # Exact rounding needs precision headroom. For larger amounts, six decimal places are enough.
    operand_type = f"decimal({MONEY_DIGITS + DECIMAL_SCALE},{DECIMAL_SCALE})"
    margin = F.coalesce(
        divide_rounded(
            profit.try_cast(operand_type),
            revenue.try_cast(operand_type),
            2,
            half_up=True,
        ),
        divide_rounded(
            *(v.try_cast("decimal(30,6)") for v in (profit, revenue)), 2, half_up=True
        ),
    )
    typed_sales = (
        _split_fields(classified_lines.filter(is_sale()))
        .withColumns({name: _parse_field(name) for name in _FIELD_KINDS})
        .withColumn("processing_days", F.date_diff("ship_date", "order_date"))
        .withColumn("gross_margin", margin.try_cast("decimal(20,2)"))
        .drop("line", "outcome")
    )
    return typed_sales if keep_fields else typed_sales.drop("fields")


def field_text(name: str) -> Column:
    """Return the raw string value of a field."""
    return F.get("fields", list(_FIELD_KINDS).index(name))


def round_to_cents(name: str, data_type: str = MONEY_TYPE) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(name, 2).try_cast(data_type).alias(name)


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(lines, fields=F.split("line", ","))


def _parse_field(name: str) -> Column:
    text = field_text(name)
    match _FIELD_KINDS[name]:
        case "priority":
            priority_labels = map_of(
                {code: F.lit(label) for code, label in PRIORITIES.items()}
            )
            return F.coalesce(priority_labels[text], F.lit(""))
        case "date":
            iso_date = F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2")
            return F.when(matches(text, _DATE_PATTERN), iso_date.try_cast("date"))
        case "integer":
            return text.try_cast("bigint")
        case "amount" if name in _COMPUTED_FIELDS:
            return to_decimal(text, AMOUNT_DIGITS)
    return text
