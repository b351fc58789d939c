"""Fixed schemas of the feeds and of the stored tables. Schemas are never inferred."""

from pyspark.sql import types as T

# The twelve columns of a titles feed row, in file order.
FEED_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country",
    "date_added", "release_year", "rating", "duration", "listed_in", "description",
]

# Titles CSV: every column nullable; release_year is read as an integer.
TITLES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "release_year" else T.StringType(), True)
        for c in FEED_COLUMNS
    ]
)

# Titles CSV read as raw text, for feeds that must keep every value exactly as sent.
TITLES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

STATUS_SCHEMA = T.StructType(
    [T.StructField("show_id", T.StringType(), True), T.StructField("status", T.StringType(), True)]
)

# Stored active and history tables: the feed columns with cast renamed star_cast,
# then the status and the load date (the partition column).
STORED_COLUMNS = [
    "show_id", "type", "title", "director", "star_cast", "country",
    "date_added", "release_year", "rating", "duration", "listed_in", "description",
    "status", "created_date",
]

STORED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c == "release_year" else T.DateType() if c == "created_date" else T.StringType(),
            True,
        )
        for c in STORED_COLUMNS
    ]
)

# Output of validation: the feed columns, the matched status and the reject reason.
VALIDATED_COLUMNS = FEED_COLUMNS + ["status", "rejected_data"]
