"""Ordered validation of a titles batch against its status rows.

The rules run as a cascade, each on the survivors of the one before, so the first
failing rule gives a row's reason:

1. ``type`` must be exactly ``Movie`` or ``TV Show``. A NULL type is dropped
   silently; any other type is rejected with ``Invalid Type !`` (copies kept).
2. ``release_year`` must lie in 1800..9999: ``Invalid Release year !``.
3. ``show_id`` must be ASCII digits only: ``Non-numeric Show ID !``.
   Rejects of rules 2 and 3 are deduplicated (equal rows once, NULL equal to NULL).
4. Survivors join the status rows on the exact id text, one row per match:
   ``A`` is accepted, ``I`` is rejected with `` Show ID is inactive !`` (leading
   space, copies kept); no match or another status drops the row silently.

The three field rules fold into one ``CASE`` expression evaluated in a single
pass; the status rule is one equi-join. Passing ``keys`` (for example
``["feed_date"]``) validates many batches at once: the keys join the status rows
and scope the deduplication, so a whole feed is validated in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import is_all_digits, year_from_text
from reelbase.sources.schemas import FEED_COLUMNS, VALIDATED_COLUMNS

# Reject reasons, exactly as the loader has always written them.
INVALID_TYPE = "Invalid Type !"
INVALID_YEAR = "Invalid Release year !"
NON_NUMERIC_ID = "Non-numeric Show ID !"
INACTIVE = " Show ID is inactive !"

# Outcomes of rows that are neither accepted nor rejected, and of passing rows.
NULL_TYPE = "null type"
NO_STATUS = "no status"
UNKNOWN_STATUS = "unknown status"
PASSED = "passed"
ACCEPTED = "accepted"

VALID_TYPES = ("Movie", "TV Show")
MIN_YEAR, MAX_YEAR = 1800, 9999


@dataclass(frozen=True)
class FieldRule:
    """One field rule: the condition a row must meet, the reason when it does not,
    and whether its rejects are deduplicated."""

    column: str
    reason: str
    dedup: bool

    def passes(self) -> Column:
        if self.column == "type":
            return F.col("type").isin(*VALID_TYPES)
        if self.column == "release_year":
            return F.col("release_year").between(MIN_YEAR, MAX_YEAR)
        return is_all_digits(F.col("show_id"))


# The field rules in the order they apply.
FIELD_RULES = [
    FieldRule("type", INVALID_TYPE, dedup=False),
    FieldRule("release_year", INVALID_YEAR, dedup=True),
    FieldRule("show_id", NON_NUMERIC_ID, dedup=True),
]


def field_outcome() -> Column:
    """First failing field rule's reason, ``null type`` for a NULL type, NULL when all pass.

    NULL comparisons count as failures, so a NULL year or id is rejected.
    """
    expr = F.when(F.col("type").isNull(), F.lit(NULL_TYPE))
    for rule in FIELD_RULES:
        expr = expr.when(~F.coalesce(rule.passes(), F.lit(False)), F.lit(rule.reason))
    return expr


def apply_field_rules(titles: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a batch by the field rules into (survivors, rejects, silently dropped).

    Rejects carry ``rejected_data``; dropped rows are the NULL-type rows.
    """
    tagged = titles.select(*keys, *FEED_COLUMNS, field_outcome().alias("rejected_data"))
    kept = [r.reason for r in FIELD_RULES if not r.dedup]
    deduped = [r.reason for r in FIELD_RULES if r.dedup]
    rejects = tagged.where(F.col("rejected_data").isin(*kept)).unionByName(
        tagged.where(F.col("rejected_data").isin(*deduped)).distinct()
    )
    survivors = tagged.where(F.col("rejected_data").isNull()).drop("rejected_data")
    dropped = tagged.where(F.col("rejected_data") == NULL_TYPE).drop("rejected_data")
    return survivors, rejects, dropped


def join_status(survivors: DataFrame, status: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Inner join of field-rule survivors to status rows on the exact id text.

    Titles without a status row vanish and repeated status rows multiply titles.
    A hot id (one title re-sent many times) lands in one shuffle partition;
    adaptive execution splits such skewed partitions at run time.
    """
    return survivors.join(status.select(*keys, "show_id", "status"), [*keys, "show_id"], "inner").select(
        *keys, *FEED_COLUMNS, "status"
    )


def validate_feed(titles: DataFrame, status: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Accepted and rejected rows of a batch; ``rejected_data`` is NULL on accepted rows.

    ``titles`` holds the 12 feed columns with ``release_year`` as an int (plus
    ``keys``); ``status`` holds ``show_id`` and ``status`` (plus ``keys``).
    ``status`` is set only on rows that reached the status rule.
    """
    survivors, rejects, _ = apply_field_rules(titles, keys)
    matched = join_status(survivors, status, keys)
    decided = matched.where(F.col("status").isin("A", "I")).withColumn(
        "rejected_data", F.when(F.col("status") == "I", F.lit(INACTIVE))
    )
    field_rejects = rejects.withColumn("status", F.lit(None).cast("string"))
    return decided.unionByName(field_rejects).select(*keys, *VALIDATED_COLUMNS)


def accepted_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rejected_data").isNull())


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rejected_data").isNotNull())


def unaccounted_rows(titles: DataFrame, status: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows that end up neither accepted nor rejected, with the cause.

    ``null type`` for a NULL type; ``no status`` for a survivor of the field rules
    with no status row; ``unknown status`` once per status match that is neither
    ``A`` nor ``I``.
    """
    survivors, _, dropped = apply_field_rules(titles, keys)
    ids = status.select(*keys, "show_id")
    no_status = survivors.join(ids, [*keys, "show_id"], "left_anti")
    unknown = join_status(survivors, status, keys).where(~F.coalesce(F.col("status").isin("A", "I"), F.lit(False)))
    cols = [*keys, *FEED_COLUMNS, "cause"]
    return (
        dropped.withColumn("cause", F.lit(NULL_TYPE)).select(*cols)
        .unionByName(no_status.withColumn("cause", F.lit(NO_STATUS)).select(*cols))
        .unionByName(unknown.withColumn("cause", F.lit(UNKNOWN_STATUS)).select(*cols))
    )


def tag_reject_reason(rows: DataFrame, reason: str | None) -> DataFrame:
    """The 12 feed columns with ``rejected_data`` set to ``reason`` (NULL when None)."""
    return rows.select(*FEED_COLUMNS, F.lit(reason).cast("string").alias("rejected_data"))


def filter_valid_type(rows: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``Movie`` or ``TV Show``."""
    return rows.where(FIELD_RULES[0].passes())


def reject_invalid_type(rows: DataFrame) -> DataFrame:
    """Rows with a non-NULL type outside the valid ones, tagged; copies kept."""
    return tag_reject_reason(rows.where(~FIELD_RULES[0].passes()), INVALID_TYPE)


def filter_valid_year(rows: DataFrame) -> DataFrame:
    """Rows with a release year in 1800..9999."""
    return rows.where(FIELD_RULES[1].passes())


def reject_invalid_year(rows: DataFrame) -> DataFrame:
    """Rows with a NULL or out-of-range year, tagged and deduplicated."""
    return tag_reject_reason(rows.where(~F.coalesce(FIELD_RULES[1].passes(), F.lit(False))), INVALID_YEAR).distinct()


def filter_numeric_id(rows: DataFrame) -> DataFrame:
    """Rows whose id is ASCII digits only."""
    return rows.where(FIELD_RULES[2].passes())


def reject_non_numeric_id(rows: DataFrame) -> DataFrame:
    """Rows with a NULL or non-numeric id, tagged and deduplicated."""
    return tag_reject_reason(
        rows.where(~F.coalesce(FIELD_RULES[2].passes(), F.lit(False))), NON_NUMERIC_ID
    ).distinct()


def filter_active(joined: DataFrame) -> DataFrame:
    """Status-joined rows with status ``A``: the accepted set."""
    return joined.where(F.col("status") == "A")


def reject_inactive(joined: DataFrame) -> DataFrame:
    """Status-joined rows with status ``I``, tagged; copies kept."""
    return tag_reject_reason(joined.where(F.col("status") == "I"), INACTIVE)


def year_from_text_column(name: str) -> Column:
    """A text year column read as an int (see ``year_from_text``)."""
    return year_from_text(name)


def field_rule_outcomes(titles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each row's field-rule outcome: a reason, ``null type`` or ``passed``."""
    return titles.select(*keys, F.coalesce(field_outcome(), F.lit(PASSED)).alias("outcome"))
