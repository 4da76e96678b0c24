"""Parse TSV and CSV text line by line and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelforge.functions import fields
from reelforge.operators.lineage import stage
from reelforge.operators.tasks import register_module_by_value
from reelforge.sources.saved import SavedTable, Workspace
from reelforge.sources.schemas import TAB, Layout

log = logging.getLogger(__name__)

register_module_by_value(__name__)


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read all plain or gzip files under ``path`` into ``file_path`` and ``line`` columns.

    The first line of each file is always dropped as a header, and empty lines are skipped. Large
    uncompressed files are split across tasks.
    """
    raw_df = reader.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_split_start = F.arrow_udf(_differs_from_previous, "boolean")(split_id)
    is_header = is_split_start & (F.col("_metadata.file_block_start") == 0)
    # Use a generator instead of a filter so that downstream predicates on lines cannot be pushed
    # below header detection. Predicates on the path are still pushed down to the scan.
    line = F.explode(
        F.when(~is_header, F.array(F.regexp_replace("value", r"\r\z", "")))
    )
    return raw_df.select("_metadata.file_path", line.alias("line")).filter(
        F.col("line") != ""
    )


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that differs from the previous one, across batch boundaries.

    Spark's text reader has no line numbers, but a task reads its splits sequentially, so a change
    in split ID identifies the first line of a split.
    """
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
        previous = values[-1]


def explode_text_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per ``line``, dropping headers and empty lines."""
    indexed_lines = F.posexplode(fields.split_lines("file_text")).alias("place", "line")
    lines_df = files_df.select("*", indexed_lines).filter(
        (F.col("place") > 0) & (F.col("line") != "")
    )
    return lines_df.drop("file_text", "place")


def fits(layout: Layout) -> Column:
    """Return a predicate that checks the field count of ``line`` against the layout."""
    count_fields = (
        fields.tsv_field_count if layout.separator == TAB else fields.csv_field_count
    )
    return count_fields(F.col("line")) == len(layout.columns)


def get_rejected_lines_table(workspace: Workspace, name: str) -> SavedTable:
    """Return the quarantine table for an input's malformed lines."""
    return workspace.table(f"rejected/{name}", "file_path string, line string")


@dataclass(frozen=True)
class ParsedLines:
    """One row per input line, holding typed fields or, if malformed, the raw ``rejected_line``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("rejected_line IS NULL").drop("rejected_line")

    @property
    def rejected(self) -> DataFrame:
        path_cols = [name for name in self.rows.columns if name == "file_path"]
        return self.rows.selectExpr(*path_cols, "rejected_line AS line").filter(
            "line IS NOT NULL"
        )

    def set_rejected_aside(self, workspace: Workspace, name: str) -> DataFrame:
        """Parse once, quarantine rejected lines with their ``file_path`` and return valid rows."""
        parsed = ParsedLines(stage(self.rows).rows)
        table = get_rejected_lines_table(workspace, name)
        log.info(
            "%s: set %d lines aside in %s",
            name,
            table.replace(parsed.rejected),
            table.path,
        )
        return parsed.accepted


def parse_lines(lines_df: DataFrame, layout: Layout) -> ParsedLines:
    """Parse ``line`` by position into the layout's columns, keeping ``file_path`` if present.

    Numbers that cannot be parsed become null.
    """
    if layout.separator == TAB:
        split_fields, decode_field = fields.tsv_fields, fields.tsv_text
    else:
        split_fields, decode_field = fields.csv_fields, fields.csv_text
    typed_cols = [
        fields.cast_text(decode_field(F.get("fields", index)), data_type).alias(name)
        for index, (name, data_type) in enumerate(layout.columns.items())
    ]
    path_cols = [name for name in lines_df.columns if name == "file_path"]
    validated_df = lines_df.withColumn(
        "rejected_line", F.when(~fits(layout), F.col("line"))
    )
    split_df = validated_df.withColumn(
        "fields", F.when(F.col("rejected_line").isNull(), split_fields(F.col("line")))
    )
    return ParsedLines(split_df.select(*path_cols, *typed_cols, "rejected_line"))
