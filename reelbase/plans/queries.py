"""Ready-to-run jobs over a data folder.

Each function takes a SparkSession and the folder holding the Parquet tables
(``title_feed``, ``status_feed``, ``feed_files``, ``catalog_active``,
``catalog_history``) and returns the job's result as a DataFrame. They are thin:
the work lives in the modules they call, which take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import graph, sketches, store
from reelbase.plans import (
    analytics, day_batch, feed_checks, feed_history, feed_trends, ingest, misspellings,
    report_upkeep, reports, title_counts, volume_breaks, withdrawal,
)
from reelbase.sources import feeds
from reelbase.sources.tables import read_table


def _active(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.scan_active_table(read_table(spark, base_dir, "catalog_active"))


def scan_active_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored active rows with status ``A`` across all load dates."""
    return _active(spark, base_dir)


def latest_active_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active rows from each title's newest load date only."""
    return reports.latest_active_snapshot(read_table(spark, base_dir, "catalog_active"))


def content_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_types(_active(spark, base_dir))


def content_growth_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_growth_by_year(_active(spark, base_dir))


def peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.peak_month(_active(spark, base_dir))


def peak_month_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.peak_month_titles(_active(spark, base_dir))


def oldest_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.oldest_content(_active(spark, base_dir))


def content_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_by_country(_active(spark, base_dir))


def content_by_country_and_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_by_country_and_title(_active(spark, base_dir))


def content_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_ratings(_active(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_categories(_active(spark, base_dir))


def standup_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.standup_by_country(_active(spark, base_dir))


def top_movie_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_movie_actors(_active(spark, base_dir))


def top_tv_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_tv_actors(_active(spark, base_dir))


def top_movie_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_movie_directors(_active(spark, base_dir))


def top_directors_in_country(spark: SparkSession, base_dir: str, country: str = "India") -> DataFrame:
    return reports.top_directors_in_country(_active(spark, base_dir), country)


def tv_season_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tv_season_rows(_active(spark, base_dir))


def tv_season_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tv_season_counts(_active(spark, base_dir))


def run_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows each of the sixteen reports has, in order."""
    return report_upkeep.report_sizes(_active(spark, base_dir))


# Feed reading, audits and validation ------------------------------------------------

FIRST_FEED_DATE = "2021-01-04"


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "title_feed"),
        read_table(spark, base_dir, "status_feed"),
        read_table(spark, base_dir, "feed_files"),
    )


def _day(spark: SparkSession, base_dir: str, feed_date: str) -> day_batch.DayBatch:
    titles, status, files = _feeds(spark, base_dir)
    return day_batch.day_batch(titles, status, files, feed_date)


def read_title_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles rows with the fixed schema and their feed date."""
    titles, _, files = _feeds(spark, base_dir)
    return feeds.read_title_feed(titles, files)


def read_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status rows without header lines, with their feed date."""
    _, status, files = _feeds(spark, base_dir)
    return feeds.read_status_feed(status, files)


def check_feed_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, status, files = _feeds(spark, base_dir)
    return feed_checks.check_feed_manifest(files, titles, status)


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.late_files(read_table(spark, base_dir, "feed_files"))


def orphan_status_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, status, files = _feeds(spark, base_dir)
    return feed_checks.orphan_status_ids(status, titles, files)


def conflicting_status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    _, status, files = _feeds(spark, base_dir)
    return feed_checks.conflicting_status_rows(status, files)


def duplicate_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.duplicate_feed_rows(read_table(spark, base_dir, "title_feed"))


def new_titles_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, _, files = _feeds(spark, base_dir)
    return feed_checks.new_titles_per_date(titles, files)


def departed_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, _, files = _feeds(spark, base_dir)
    return feed_checks.departed_titles(titles, files)


def days_active_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    _, status, files = _feeds(spark, base_dir)
    return feed_checks.days_active_per_title(status, files)


def title_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.title_name_collisions(read_table(spark, base_dir, "title_feed"))


def parse_date_added(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.parse_date_spellings(read_table(spark, base_dir, "title_feed"))


def invalid_date_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.invalid_date_values(read_table(spark, base_dir, "title_feed"))


def reject_summary_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, status, files = _feeds(spark, base_dir)
    return feed_checks.reject_summary_by_date(titles, status, files)


def stream_file_quality_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-rule outcomes per titles file, computed as one batch job."""
    return feed_checks.file_quality(read_table(spark, base_dir, "title_feed"))


def validate_feed(spark: SparkSession, base_dir: str, feed_date: str = FIRST_FEED_DATE) -> DataFrame:
    return day_batch.validate_day(_day(spark, base_dir, feed_date))


def join_status(spark: SparkSession, base_dir: str, feed_date: str = FIRST_FEED_DATE) -> DataFrame:
    return day_batch.join_status_day(_day(spark, base_dir, feed_date))


def unaccounted_rows(spark: SparkSession, base_dir: str, feed_date: str = FIRST_FEED_DATE) -> DataFrame:
    return day_batch.unaccounted_day(_day(spark, base_dir, feed_date))


# Stored tables and the daily job ------------------------------------------------------

LAST_FEED_DATE = "2021-02-28"
RESUME_AFTER = "2021-01-31"


def _fresh_tables(spark: SparkSession, base_dir: str, label: str) -> tuple[str, store.CatalogTables]:
    """New tables in a new database, seeded with the folder's prior stored state."""
    database = store.create_database(spark, label)
    tables = store.CatalogTables.in_database(database)
    store.create_tables(spark, tables)
    store.load_prior_state(
        spark, tables, read_table(spark, base_dir, "catalog_active"), read_table(spark, base_dir, "catalog_history")
    )
    return database, tables


def filter_recent_loads(spark: SparkSession, base_dir: str, as_of: str = FIRST_FEED_DATE, days: int = 7) -> DataFrame:
    """Stored active rows loaded within ``days`` before ``as_of``."""
    return store.filter_recent_loads(read_table(spark, base_dir, "catalog_active"), as_of, days)


def anti_join_history(spark: SparkSession, base_dir: str, feed_date: str = FIRST_FEED_DATE) -> DataFrame:
    """Raw rows of the date whose id is not among the recently loaded active ids."""
    batch = _day(spark, base_dir, feed_date)
    return store.anti_join_history(batch.titles, read_table(spark, base_dir, "catalog_active"), feed_date)


# Catalog analytics -------------------------------------------------------------------


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_countries(_active(spark, base_dir))


def country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_share(_active(spark, base_dir))


def category_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_by_year(_active(spark, base_dir))


def cumulative_content_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cumulative_content_growth(_active(spark, base_dir))


def monthly_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_additions(_active(spark, base_dir))


def release_lag_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.release_lag_by_type(_active(spark, base_dir))


def movie_duration_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.movie_duration_by_decade(_active(spark, base_dir))


def rating_mix_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rating_mix_by_type(_active(spark, base_dir))


def top_category_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_category_per_country(_active(spark, base_dir))


def title_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.title_credits(_active(spark, base_dir))


def actor_director_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.actor_director_pairs(_active(spark, base_dir))


def actor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.actor_pairs(_active(spark, base_dir))


def prolific_actors_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.prolific_actors_by_decade(_active(spark, base_dir))


def stratified_sample_titles(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return analytics.stratified_sample_titles(_active(spark, base_dir), seed=seed)


# Feed history ------------------------------------------------------------------------

AS_OF_DATE = "2021-02-14"


SPLIT_DATE = "2021-02-01"


def _split_by_date(titles: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles rows of files dated before ``SPLIT_DATE``, and of the rest."""
    early = files.where(F.col("feed_date") < F.lit(SPLIT_DATE).cast("date")).select(F.col("file_name").alias("feed_file"))
    return titles.join(early, "feed_file", "left_semi"), titles.join(early, "feed_file", "left_anti")


def latest_title_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed current-row table after merging the feed in two deliveries."""
    titles, _, files = _feeds(spark, base_dir)
    table = f"{store.create_database(spark, 'current')}.current_titles"
    feed_history.create_current_table(spark, table)
    for part in _split_by_date(titles, files):
        feed_history.merge_current(spark, table, part, files)
    return feed_history.read_current(spark, table)


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    _, status, files = _feeds(spark, base_dir)
    return feed_history.status_transitions(status, files)


def catalog_as_of(spark: SparkSession, base_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    titles, status, files = _feeds(spark, base_dir)
    return feed_history.catalog_as_of(titles, status, files, as_of)


def title_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored versions table, built from the earlier dates and extended by the later ones."""
    titles, _, files = _feeds(spark, base_dir)
    table = f"{store.create_database(spark, 'versions')}.title_versions"
    feed_history.create_versions_table(spark, table)
    for part in _split_by_date(titles, files):
        feed_history.extend_versions(spark, table, part, files)
    return spark.table(table)


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_history.name_variants(read_table(spark, base_dir, "title_feed"))


# Sketches and graphs -----------------------------------------------------------------


def approx_distinct_actors_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_actors_by_country(_active(spark, base_dir))


def approx_release_year_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_release_year_quantiles(_active(spark, base_dir))


def approx_top_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_actors(read_table(spark, base_dir, "title_feed"))


def approx_daily_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    titles, _, files = _feeds(spark, base_dir)
    return sketches.approx_daily_distinct_ids(feeds.with_feed_date(titles.select("show_id", "feed_file"), files))


def near_duplicate_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.near_duplicate_pairs(_active(spark, base_dir))


def actor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.actor_components(_active(spark, base_dir))


def collaboration_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.collaboration_distance(_active(spark, base_dir))


def person_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.person_rank(_active(spark, base_dir))


# Learned models ----------------------------------------------------------------------



# Landing and analyst SQL -------------------------------------------------------------

LANDED_BEFORE = "2021-01-31 00:00:00+00:00"
LANDED_UNTIL = "2021-02-15 00:00:00+00:00"


def catalog_sql_view(spark: SparkSession, base_dir: str, sql: str = ingest.EXAMPLE_CATALOG_SQL) -> DataFrame:
    """An analyst's SQL over the active catalog, registered as the view ``catalog``."""
    return ingest.catalog_sql_view(spark, _active(spark, base_dir), sql)


def ingest_new_files(
    spark: SparkSession, base_dir: str, landed_before: str = LANDED_BEFORE, until: str = LANDED_UNTIL
) -> DataFrame:
    """Rows landed for files delivered after ``landed_before`` up to ``until``.

    Files delivered by ``landed_before`` are landed first (the earlier state). The
    later landing then stops after writing the rows of half of its files without
    logging them, and is restarted; every file still lands exactly once.
    """
    titles, status, files = _feeds(spark, base_dir)
    database = store.create_database(spark, "landing")
    landing, log = f"{database}.landed_rows", f"{database}.landed_files"
    ingest.create_landing_tables(spark, landing, log)
    ingest.ingest_new_files(spark, titles, status, files, landing, log, landed_before)
    earlier = spark.table(log).select("file_name").checkpoint()
    pending = ingest.files_to_land(spark, files, log, until)
    half = pending.where(F.abs(F.xxhash64("file_name")) % 2 == 0)
    ingest.land_rows(spark, titles, status, half, landing)
    ingest.ingest_new_files(spark, titles, status, files, landing, log, until)
    return (
        spark.table(landing)
        .join(earlier, "file_name", "left_anti")
        .select("kind", "file_name", "feed_date", "show_id", "status", "title")
    )


# Single steps of the validation cascade -------------------------------------------------


def _step(name: str):
    def run(spark: SparkSession, base_dir: str, feed_date: str = FIRST_FEED_DATE) -> DataFrame:
        return day_batch.rule_steps(_day(spark, base_dir, feed_date))[name]

    run.__name__ = name
    run.__doc__ = f"The ``{name}`` step of the validation cascade for one feed date."
    return run


filter_valid_type = _step("filter_valid_type")
reject_invalid_type = _step("reject_invalid_type")
filter_valid_year = _step("filter_valid_year")
reject_invalid_year = _step("reject_invalid_year")
filter_numeric_id = _step("filter_numeric_id")
reject_non_numeric_id = _step("reject_non_numeric_id")
filter_active = _step("filter_active")
reject_inactive = _step("reject_inactive")
union_rejects = _step("union_rejects")
intersect_rows = _step("intersect_rows")
except_rows = _step("except_rows")
symmetric_difference = _step("symmetric_difference")


def similar_titles_by_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.similar_titles_by_people(_active(spark, base_dir))


# Watching the feeds, and directories of the catalog -------------------------------------


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps, distinct and new values of every titles column on every feed date."""
    titles, _, files = _feeds(spark, base_dir)
    return feed_trends.feed_profile(titles, files)


def title_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the titles that became active in a week, the share active in each later week."""
    _, status, files = _feeds(spark, base_dir)
    return feed_trends.title_survival(status, files)


def recover_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that pass validation once spaces, letter case and number spelling are mended."""
    return feed_trends.recover_rejected_rows(*_feeds(spark, base_dir))


def report_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of every report as numbered text; prints the first rows under the reports' headings."""
    lines = reports.report_lines(_active(spark, base_dir))
    reports.print_reports(lines)
    return lines


def withdraw_inactive_titles(spark: SparkSession, base_dir: str, until: str = LAST_FEED_DATE) -> DataFrame:
    """Active and history tables after titles last reported inactive have moved to history."""
    _, tables = _fresh_tables(spark, base_dir, "withdrawal")
    _, status, files = _feeds(spark, base_dir)
    withdrawal.withdraw_titles(spark, tables, withdrawal.last_reported_inactive(status, files, until))
    return store.stacked_tables(spark, tables)


def feed_volume_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of feed dates with a steady number of accepted or rejected rows; a new run is a lasting shift."""
    return volume_breaks.feed_volume_breaks(*_feeds(spark, base_dir))


def weekly_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every feed date, about how many different titles the feeds of the seven days up to it held."""
    titles, _, files = _feeds(spark, base_dir)
    table = f"{store.create_database(spark, 'title_counts')}.title_sketches"
    title_counts.create_sketch_table(spark, table)
    title_counts.store_sketches(spark, table, feeds.with_feed_date(titles.select("show_id", "feed_file"), files))
    sketches_by_date = spark.table(table)
    return title_counts.distinct_titles(sketches_by_date, title_counts.trailing_ranges(sketches_by_date, 7))
