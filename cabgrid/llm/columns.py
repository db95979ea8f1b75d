"""Keeps a table's own columns apart from those an operator works with, whatever their names are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with its columns named ``_0``, ``_1`` and so on, so that no name can clash with another."""
    return rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))


def place(rows: DataFrame, name: str) -> str:
    """What ``numbered(rows)`` calls the column ``name``."""
    return f"_{rows.columns.index(name)}"


def named(found: DataFrame, rows: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``rows`` under their own names again, followed by ``results``.

    A column of ``rows`` that has the name of a result, in whatever case, is replaced in its place.
    """
    own = {name.lower(): column.alias(name) for name, column in results.items()}
    kept = [own.pop(name.lower(), F.col(f"_{i}").alias(name)) for i, name in enumerate(rows.columns)]
    return found.select(*kept, *own.values())
