"""Stored tables: merges, archive, expiry and replays against their closed-form SQL."""

import pytest

from reelbase.operators import store
from reelbase.plans import day_batch, queries


def test_few_rows_of_a_date_are_written_as_one_file(spark):
    tables = store.CatalogTables.in_database(store.create_database(spark, "files"))
    store.create_tables(spark, tables)
    lines = spark.range(0, 80, 1, 8).selectExpr("'content_types' AS report", "string(id) AS line", "1L AS copies")
    store.replace_date(spark, tables.report_lines, lines.persist(), "2021-01-04")
    stored = spark.table(tables.report_lines)
    assert stored.count() == 80 and len(stored.inputFiles()) == 1
