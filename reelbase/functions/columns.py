"""Column expressions for the catalog's text fields.

Every function here returns a ``pyspark.sql.Column`` built only from built-in
Spark functions, so callers stay inside whole-stage code generation and the
optimizer can push filters and prune columns around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of list-valued columns (director, cast, listed_in).
LIST_SEPARATOR = ", "

# English month names and their three-letter abbreviations, in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Java regular expressions: \z anchors at the very end (``$`` would allow a final newline).
_DATE_SHAPE = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_items(c: str | Column) -> Column:
    """Split a list column on exactly ``", "``; no trimming, no dedup.

    NULL stays NULL (so ``explode`` gives no row) and ``""`` gives one empty item.
    """
    return F.split(_col(c), LIST_SEPARATOR)


def person_items(c: str | Column) -> Column:
    """Names of a director or cast list, split on ``", "`` with empty items removed."""
    return F.filter(list_items(c), lambda x: x != "")


def country_items(c: str | Column) -> Column:
    """Countries of a country text: split on ``,``, each trimmed, empty items removed."""
    return F.filter(F.transform(F.split(_col(c), ","), lambda x: F.trim(x)), lambda x: x != "")


def is_all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL."""
    return _col(c).rlike(r"^[0-9]+\z")


def year_from_text(c: str | Column) -> Column:
    """Read a year text as an int: an optional ``-`` and ASCII digits, else NULL.

    Texts such as ``20x1``, ``2015.0`` or `` 2015`` become NULL rather than failing,
    and so do values beyond the int range.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def _month_number(name: Column) -> Column:
    pairs = []
    for i, (full, short) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        pairs += [F.lit(full), F.lit(i)]
        if short != full:
            pairs += [F.lit(short), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), name)


def parse_date_added(c: str | Column) -> Column:
    """Parse an English ``date_added`` text to a DATE, NULL when it does not parse.

    The text is trimmed of outer spaces and every comma with the spaces after it
    becomes ``", "``; the result must then read ``<Month> <d>, <yyyy>`` with a full
    or three-letter month name, a one- or two-digit day and a four-digit year.
    ``March 05,2019`` and `` Mar 5, 2019`` parse; ``2019-03-05``, two-digit years,
    trailing notes and impossible dates such as ``February 30, 2020`` give NULL.
    """
    text = F.regexp_replace(F.trim(_col(c)), ", *", ", ")
    month = _month_number(F.regexp_extract(text, _DATE_SHAPE, 1))
    day = F.regexp_extract(text, _DATE_SHAPE, 2)
    year = F.regexp_extract(text, _DATE_SHAPE, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(month.isNotNull() & (year != ""), F.try_to_date(iso, "yyyy-MM-dd"))
