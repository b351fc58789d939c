"""Column names that can't clash: tables may bring columns named like those an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def plainly_named(rows: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """The rows with columns named by position, and the new names of ``columns``.

    ``toDF(*rows.columns)`` brings the old names back.
    """
    names = [f"column_{i}" for i in range(len(rows.columns))]
    return rows.toDF(*names), [names[rows.columns.index(c)] for c in columns]
