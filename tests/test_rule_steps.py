"""Each single step of the validation cascade against its reference SQL."""

import pytest

from reelbase.plans import day_batch, queries
from tests.conftest import as_bag, duck_for, spark_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(day_batch.RULE_STEP_SQL))
def test_step_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_for(folder).execute(day_batch.RULE_STEP_SQL[name]).fetchall()
    assert as_bag(got) == as_bag(want)
