"""Feed history queries against their reference SQL, and the name key's law."""

import unicodedata

import pytest
from reelbase.operators import store
from reelbase.plans import feed_history, queries
from tests.conftest import as_bag, duck_for, spark_rows

CASES = [
    ("latest_title_per_id", feed_history.LATEST_TITLE_PER_ID_SQL),
    ("status_transitions", feed_history.STATUS_TRANSITIONS_SQL),
    ("catalog_as_of", feed_history.CATALOG_AS_OF_SQL),
    ("title_versions", feed_history.TITLE_VERSIONS_SQL),
    ("name_variants", feed_history.NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_query_matches_sql(spark, request, folder_name, name, sql):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_for(folder).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)


def test_versions_extended_in_steps_equal_one_pass(spark, odd):
    from reelbase.sources.tables import read_table

    titles, files = read_table(spark, odd, "title_feed"), read_table(spark, odd, "feed_files")
    stored = spark_rows(queries.title_versions(spark, odd))
    one_pass = spark_rows(feed_history.title_versions(titles, files))
    assert as_bag(stored) == as_bag(one_pass)


def test_current_table_merged_in_steps_equals_one_pass(spark, odd):
    from reelbase.sources.tables import read_table

    titles, files = read_table(spark, odd, "title_feed"), read_table(spark, odd, "feed_files")
    stored = spark_rows(queries.latest_title_per_id(spark, odd))
    one_pass = spark_rows(feed_history.latest_title_per_id(titles, files))
    assert as_bag(stored) == as_bag(one_pass)


def test_same_dates_again_change_no_versions(spark, odd):
    titles, files = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("title_feed", "feed_files"))
    table = f"{store.create_database(spark, 'again')}.versions"
    feed_history.create_versions_table(spark, table)
    feed_history.extend_versions(spark, table, titles, files)
    once = as_bag(spark_rows(spark.table(table)))
    feed_history.extend_versions(spark, table, titles, files)
    assert as_bag(spark_rows(spark.table(table))) == once
