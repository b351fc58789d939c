"""reelbase: Spark-native loader and analytics for a catalog of films and TV shows.

The library reads delivered title and status feeds, validates them with ordered
rules, keeps date-partitioned active and history tables with a retention window,
and answers catalog questions (growth, peak months, top people and categories,
co-appearance graphs, feed audits) as composable DataFrame functions.

Subpackages:

* ``functions``  - column expressions shared by every job (list splitting,
  date parsing, year parsing).
* ``sources``    - readers for the feeds, the delivery manifest and the
  stored tables.
* ``operators``  - building blocks: relational helpers, validation rules,
  table merges, sketches and graph algorithms.
* ``plans``      - the catalog reports, analytics and the daily job.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
