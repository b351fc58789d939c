"""Landing new files exactly once, and analyst SQL over the catalog view."""

import pytest

from reelbase.plans import ingest, queries
from tests.conftest import as_bag, duck_for, spark_rows


@pytest.mark.parametrize("name,sql", [
    ("ingest_new_files", ingest.INGEST_NEW_FILES_SQL),
    ("catalog_sql_view", ingest.CATALOG_SQL_VIEW_SQL),
], ids=["ingest_new_files", "catalog_sql_view"])
def test_matches_sql(spark, sf001, name, sql):
    got = spark_rows(getattr(queries, name)(spark, sf001))
    want = duck_for(sf001).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)
