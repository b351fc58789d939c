"""Readers for the feeds, the delivery manifest and the stored catalog tables."""

from reelbase.sources.feeds import (
    read_status_csv,
    read_status_feed,
    read_title_feed,
    read_titles_csv,
    with_feed_date,
)
from reelbase.sources.schemas import (
    FEED_COLUMNS,
    STATUS_SCHEMA,
    STORED_COLUMNS,
    STORED_SCHEMA,
    TITLES_SCHEMA,
)
from reelbase.sources.tables import read_table, table_path

__all__ = [
    "FEED_COLUMNS",
    "STATUS_SCHEMA",
    "STORED_COLUMNS",
    "STORED_SCHEMA",
    "TITLES_SCHEMA",
    "read_status_csv",
    "read_status_feed",
    "read_table",
    "read_title_feed",
    "read_titles_csv",
    "table_path",
    "with_feed_date",
]
