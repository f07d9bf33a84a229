"""Helpers for attribute maps and arrays of attribute names."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_or_empty(attributes: Column | str) -> Column:
    """Replace a null map with an empty map."""
    return F.coalesce(attributes, F.create_map().cast("map<string,string>"))


def list_or_empty(names: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(names, F.array().cast("array<string>"))


def list_contains(name: Column | str, names: Column | str) -> Column:
    """Check whether `names` contains `name`, returning false instead of null."""
    return F.coalesce(F.array_contains(names, name), F.lit(False))


def map_of(columns: Mapping[str, Column], value_type: str = "string") -> Column:
    """Build a map column with literal keys and values cast to `value_type`."""
    values = F.array(*(column.cast(value_type) for column in columns.values()))
    return F.map_from_arrays(F.lit(list(columns)), values).cast(
        f"map<string,{value_type}>"
    )


def without_nulls(attributes: Column) -> Column:
    """Drop map entries with null values."""
    return F.map_filter(attributes, lambda _, value: value.isNotNull())


def _without_keys_of(lower: Column, upper: Column) -> Column:
    return F.map_filter(lower, lambda key, _: ~F.map_contains_key(upper, key))


def _drop_overridden_keys(map_columns: list[Column | str]) -> list[Column]:
    maps = [map_or_empty(map_column) for map_column in map_columns]
    return [reduce(_without_keys_of, maps[i:]) for i in range(len(maps))]


def merge_maps(*map_columns: Column | str) -> Column:
    """Merge maps. For duplicate keys, the last map takes precedence, even if its value is null."""
    return F.map_concat(*_drop_overridden_keys(list(map_columns)))


def merge_mostly_disjoint_maps(base: Column, overrides: Column) -> Column:
    """Like `merge_maps`, for two rarely overlapping maps of any type. `overrides` may be null."""
    has_overlap = F.arrays_overlap(F.map_keys(base), F.map_keys(overrides))
    filtered_base = F.when(has_overlap, _without_keys_of(base, overrides)).otherwise(
        base
    )
    return F.when(overrides.isNull(), base).otherwise(
        F.map_concat(filtered_base, overrides)
    )


def merge_entries_with_origin(**named_maps: Column | str) -> Column:
    """Like `merge_maps`, as an array of (attribute, value, origin); origin names the source map."""

    def build_entries(origin: str, map_column: Column) -> Column:
        return F.transform(
            F.map_entries(map_column),
            lambda entry: F.struct(
                entry["key"].alias("attribute"),
                entry["value"].alias("value"),
                F.lit(origin).alias("origin"),
            ),
        )

    return F.concat(
        *map(
            build_entries, named_maps, _drop_overridden_keys(list(named_maps.values()))
        )
    )
