"""Catalog analytics against their reference SQL, and the sampler's properties."""

import math

import pytest

from reelbase.plans import analytics, queries
from tests.conftest import as_bag, duck_for, spark_rows

CASES = [
    ("top_countries", analytics.TOP_COUNTRIES_SQL, True),
    ("country_share", analytics.COUNTRY_SHARE_SQL, False),
    ("category_by_year", analytics.CATEGORY_BY_YEAR_SQL, False),
    ("cumulative_content_growth", analytics.CUMULATIVE_CONTENT_GROWTH_SQL, False),
    ("monthly_additions", analytics.MONTHLY_ADDITIONS_SQL, False),
    ("release_lag_by_type", analytics.RELEASE_LAG_BY_TYPE_SQL, False),
    ("movie_duration_by_decade", analytics.MOVIE_DURATION_BY_DECADE_SQL, False),
    ("rating_mix_by_type", analytics.RATING_MIX_BY_TYPE_SQL, False),
    ("top_category_per_country", analytics.TOP_CATEGORY_PER_COUNTRY_SQL, False),
    ("title_credits", analytics.TITLE_CREDITS_SQL, False),
    ("actor_director_pairs", analytics.ACTOR_DIRECTOR_PAIRS_SQL, True),
    ("actor_pairs", analytics.ACTOR_PAIRS_SQL, True),
    ("prolific_actors_by_decade", analytics.PROLIFIC_ACTORS_BY_DECADE_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_sql(spark, request, folder_name, name, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_for(folder).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)
    if ordered:
        assert got == [tuple(r) for r in want]


def test_stratified_sample_is_reproducible_and_sized(spark, sf001):
    first = sorted(spark_rows(queries.stratified_sample_titles(spark, sf001, seed=7)))
    again = sorted(spark_rows(queries.stratified_sample_titles(spark, sf001, seed=7)))
    assert first == again
    pairs = spark_rows(queries.scan_active_table(spark, sf001).select("show_id", "type").distinct())
    assert set(first) <= set(pairs)
    for kind in {t for _, t in pairs}:
        m = sum(1 for _, t in pairs if t == kind)
        got = sum(1 for _, t in first if t == kind)
        assert abs(got - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2
