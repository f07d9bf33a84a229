"""Column functions for splitting text into lines and removing lines by index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.arrays import let, index_range


def lines_of(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def without_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. A null array leaves the text unchanged."""

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.concat_ws("\n", F.transform(kept_indices, lambda i: lines[i]))

    return F.when(line_numbers.isNull(), text).otherwise(
        let(lines_of(text), join_kept_lines)
    )
