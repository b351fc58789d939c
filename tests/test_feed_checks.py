"""Feed audits and one-day validation against their reference SQL."""

import pytest

from reelbase.plans import day_batch, feed_checks, queries
from tests.conftest import as_bag, duck_for, spark_rows

CASES = [
    ("read_title_feed", feed_checks.READ_TITLE_FEED_SQL),
    ("read_status_feed", feed_checks.READ_STATUS_FEED_SQL),
    ("check_feed_manifest", feed_checks.CHECK_FEED_MANIFEST_SQL),
    ("late_files", feed_checks.LATE_FILES_SQL),
    ("orphan_status_ids", feed_checks.ORPHAN_STATUS_IDS_SQL),
    ("conflicting_status_rows", feed_checks.CONFLICTING_STATUS_ROWS_SQL),
    ("duplicate_feed_rows", feed_checks.DUPLICATE_FEED_ROWS_SQL),
    ("new_titles_per_date", feed_checks.NEW_TITLES_PER_DATE_SQL),
    ("departed_titles", feed_checks.DEPARTED_TITLES_SQL),
    ("days_active_per_title", feed_checks.DAYS_ACTIVE_PER_TITLE_SQL),
    ("title_name_collisions", feed_checks.TITLE_NAME_COLLISIONS_SQL),
    ("parse_date_added", feed_checks.PARSE_DATE_ADDED_SQL),
    ("invalid_date_values", feed_checks.INVALID_DATE_VALUES_SQL),
    ("reject_summary_by_date", day_batch.REJECT_SUMMARY_BY_DATE_SQL),
    ("stream_file_quality_batch", feed_checks.FILE_QUALITY_SQL),
    ("validate_feed", day_batch.VALIDATE_FEED_SQL),
    ("join_status", day_batch.JOIN_STATUS_SQL),
    ("unaccounted_rows", day_batch.UNACCOUNTED_ROWS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_query_matches_sql(spark, request, folder_name, name, sql):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_for(folder).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)
