"""A user's own transform steps over raw records, run before any check or cleaning.

Steps are numbered and run in numeric order, each on what the one before left. A
step may rename a file's columns, change or drop its records, or both.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.batch_ids import batch_id


class Step(NamedTuple):
    """``header`` makes new names from a file's names and batch id.

    ``records`` gets records with ``cells``, their file's ``path`` and ``batch_uuid``,
    and the ``header`` as this step leaves it.
    """

    header: Callable[[Column, Column], Column] | None = None
    records: Callable[[DataFrame], DataFrame] | None = None


def apply_steps(files: DataFrame, records: DataFrame, steps: Mapping[int, Step]) -> tuple[DataFrame, DataFrame]:
    """``files`` (path, header, ...) and ``records`` (path, cells, ...) after all ``steps``."""
    if not steps:
        return files, records
    columns = files.columns, records.columns
    files = files.withColumn("batch_uuid", batch_id("path"))
    records = records.join(files.select("path", "batch_uuid", "header"), "path")
    for number in sorted(steps):
        step = steps[number]
        if step.header:
            names = step.header(F.col("header"), F.col("batch_uuid"))
            files, records = files.withColumn("header", names), records.withColumn("header", names)
        if step.records:
            records = step.records(records)
    return files.select(columns[0]), records.select(columns[1])


def upper_case_names() -> Step:
    """Put the letters a-z of column names into upper case."""
    upper = lambda name: F.translate(name, string.ascii_lowercase, string.ascii_uppercase)
    return Step(header=lambda header, _: F.transform(header, upper))


def _place(column: str) -> Column:
    """Where the cells of ``column`` are, from 1; 0 if the file has no such column."""
    return F.coalesce(F.array_position("header", column), F.lit(0)).cast("int")


def replace_cells(column: str, values: Sequence[str], new: str) -> Step:
    """Put ``new`` where a cell of ``column`` is exactly one of ``values``."""
    changed = lambda cell, i: F.when((i + 1 == _place(column)) & cell.isin(*values), F.lit(new)).otherwise(cell)
    return Step(records=lambda rows: rows.withColumn("cells", F.transform("cells", changed)))


def keep_records(column: str, values: Sequence[str]) -> Step:
    """Drop records whose cell of ``column`` is none of ``values``; records without that cell stay."""

    def kept(rows: DataFrame) -> DataFrame:
        place = _place(column)
        cell = F.when(place > 0, F.try_element_at(F.col("cells"), place))
        return rows.where((place == 0) | (F.size("cells") < place) | F.coalesce(cell.isin(*values), F.lit(False)))

    return Step(records=kept)
