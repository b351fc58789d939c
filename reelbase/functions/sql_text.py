"""SQL text fragments for the reference SQL that states what the jobs return.

The reference SQL is written for an engine independent of Spark (it runs in DuckDB
over the same Parquet tables) and is used by the tests to check the jobs.
"""

from reelbase.functions.columns import MONTH_ABBREVIATIONS, MONTH_NAMES

# Rows every catalog report reads: stored active rows with status 'A'.
ACTIVE_ROWS_SQL = "(SELECT * FROM catalog_active WHERE status = 'A')"

_SHAPE = "'^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$'"


def _month_case(name_sql: str) -> str:
    whens = []
    for i, (full, short) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        whens.append(f"WHEN '{full}' THEN {i}")
        if short != full:
            whens.append(f"WHEN '{short}' THEN {i}")
    return f"(CASE {name_sql} {' '.join(whens)} END)"


def parsed_date_sql(col: str) -> str:
    """DuckDB expression for the parsed ``date_added`` (see ``parse_date_added``)."""
    s = f"regexp_replace(trim({col}), ', *', ', ', 'g')"
    month = _month_case(f"regexp_extract({s}, {_SHAPE}, 1)")
    day = f"regexp_extract({s}, {_SHAPE}, 2)"
    year = f"regexp_extract({s}, {_SHAPE}, 3)"
    return (
        f"(CASE WHEN regexp_matches({s}, {_SHAPE}) AND {month} IS NOT NULL THEN "
        f"CAST(try_strptime({year} || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || lpad({day}, 2, '0'), '%Y-%m-%d') AS DATE) END)"
    )


def year_from_text_sql(col: str) -> str:
    """DuckDB expression for ``year_from_text``."""
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"
