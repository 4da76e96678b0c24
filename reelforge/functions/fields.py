"""Expressions that parse lines of delimited text into typed fields.

Spark's CSV parser reads empty strings as null, accepts numbers such as ``1e3`` and cannot
distinguish a line with an extra field from one with a malformed number. The feeds require all
three distinctions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TSV_NULL = r"\N"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"?'
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _count_fields(line: Column, separator: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(separator))) + 1


def tsv_fields(line: Column) -> Column:
    return F.split(line, "\t")


def tsv_field_count(line: Column) -> Column:
    return _count_fields(line, "\t")


def tsv_text(field: Column) -> Column:
    """Return the value of a TSV field. Quotes are literal and only ``\\N`` maps to null."""
    return F.when(field != TSV_NULL, field)


def csv_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. An unclosed quote runs to the end of line."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def csv_field_count(line: Column) -> Column:
    """Count the fields :func:`csv_fields` would return, splitting only lines with quotes."""
    return F.when(line.contains('"'), F.size(csv_fields(line))).otherwise(
        _count_fields(line, ",")
    )


def csv_text(field: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_SEGMENT, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '"', '""'), F.lit(None))
        .when(field.contains('"'), unquoted)
        .otherwise(field)
    )


def cast_text(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``. Numbers are null unless in plain notation and within range."""
    if data_type == "string":
        return text
    number = text.try_cast(data_type)
    if data_type == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(text.rlike(_INTEGER_PATTERN), number)
