"""Replays of several dates, and the command line, on small feeds made up for the tests."""

import datetime as dt
import uuid

import pytest

from reelbase.operators import store
from reelbase.sources.schemas import FEED_COLUMNS

DAYS = ["2021-01-01", "2021-01-02", "2021-01-03"]


def title_row(show_id, kind="Movie"):
    values = {"show_id": show_id, "type": kind, "title": f"Title {show_id}", "release_year": "2020", "listed_in": "Dramas"}
    return tuple(values.get(c) for c in FEED_COLUMNS)


@pytest.fixture(scope="module")
def feeds(spark):
    """Title 3 of the second date comes in a correction file, after the third date; title 4 is inactive."""
    sent = {"d1": "1", "d2": "124", "d2_fix": "3", "d3": "1"}
    arrival = {"d1": (DAYS[0], 1), "d2": (DAYS[1], 2), "d3": (DAYS[2], 3), "d2_fix": (DAYS[1], 4)}
    files = [
        (f"{kind}_{name}.csv", kind, dt.date.fromisoformat(day), dt.datetime(2021, 1, at))
        for kind in ("titles", "status") for name, (day, at) in arrival.items()
    ]
    titles = [(*title_row(i), f"titles_{name}.csv") for name, ids in sent.items() for i in ids]
    status = [(i, "I" if i == "4" else "A", f"status_{name}.csv") for name, ids in sent.items() for i in ids]
    return (
        spark.createDataFrame(titles, ", ".join(f"`{c}` string" for c in [*FEED_COLUMNS, "feed_file"])),
        spark.createDataFrame(status, "show_id string, status string, feed_file string"),
        spark.createDataFrame(files, "file_name string, kind string, feed_date date, delivered_at timestamp"),
    )


def test_tables_are_filled_again_after_a_stop(spark):
    tables = store.CatalogTables.in_database(store.create_database(spark, "prior"))
    store.create_tables(spark, tables)
    row = spark.table(tables.active).schema
    prior = spark.createDataFrame([tuple(dt.date(2021, 1, 1) if f.name == "created_date" else None for f in row)], row)
    spark.sql(f"DROP TABLE {tables.load_log}")
    store.load_prior_state(spark, tables, prior, prior)
    for _ in range(2):
        store.create_tables(spark, tables, (prior, prior))
    assert store.stacked_tables(spark, tables).count() == 2
