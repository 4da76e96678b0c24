"""String expressions for keys, paths and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into its non-empty items, preserving order and whitespace."""
    return F.array_remove(F.split(text, ","), "")


def split_list_distinct(text: Column | str) -> Column:
    """Like :func:`split_list`, but keep only the first occurrence of each item."""
    return F.array_distinct(split_list(text))


def list_length(text: Column | str) -> Column:
    """Count comma-separated items, including empty ones. Empty text gives 0 and null gives null."""
    return F.when(F.length(text) == 0, 0).otherwise(F.array_size(F.split(text, ",")))


def concat_distinct(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(value)), ",")


def title_key(catalog_id: Column | str) -> Column:
    """Convert a rating site's catalog id to a title key."""
    return F.concat(F.lit("tt"), catalog_id)


def parent_dir(path: Column | str) -> Column:
    """Return the part of a path before its last slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def order_of_magnitude(count: Column) -> Column:
    """Return a positive integer's order of magnitude. Counts digits since ``log10`` is inexact."""
    return F.length(count.cast("string")) - 1


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens, each a maximal run of Unicode letters or decimal digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))
