"""People whose names are probably misspellings of better-known people's.

Two names within two edits of each other have a remnant in common after up to two characters are deleted from
each. So every name is filed under its remnants, and only names that share one are compared, never a common name with
all others. Long names have too many remnants; they are cut in three, and one of the parts stands unchanged
in the other name, at most two characters off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Each edit needs this many characters in the longer name.
CHARACTERS_PER_EDIT = 5
#: Names up to the first length are filed under remnants, from the second on under parts; a pair always has one in common.
REMNANTS_UP_TO, PARTS_FROM = 32, 30


def _without_one(name: Column) -> Column:
    """The name with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _remnants(name: Column) -> Column:
    """The name and what is left of it after as many deletions as its length allows edits."""
    once = _without_one(name)
    twice = F.flatten(F.transform(once, _without_one))
    size = F.length(name)
    none = F.array().cast("array<string>")
    longest = size + F.when(size + MOST_EDITS >= MOST_EDITS * CHARACTERS_PER_EDIT, MOST_EDITS).otherwise(1)
    edits = F.when(size > REMNANTS_UP_TO, -1).otherwise(F.floor(longest / CHARACTERS_PER_EDIT))
    more = F.when(edits >= 2, F.concat(once, twice)).when(edits == 1, once).otherwise(none)
    return F.array_distinct(F.when(edits >= 1, F.concat(F.array(name), more)).otherwise(none))


def _part(name: Column, size: Column, number: Column, shift: Column | int = 0) -> Column:
    """One third of a name of ``size`` characters, or what stands ``shift`` further on in another name."""
    start = F.floor(size * number / 3).cast("int")
    end = F.floor(size * (number + 1) / 3).cast("int")
    at = start + shift
    return F.when(at >= 0, F.concat_ws(":", size, number, F.substring(name, at + 1, end - start)))


def _own_parts(name: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda number: _part(name, F.length(name), number))


def _parts_of_others(name: Column) -> Column:
    """The parts that names within two edits of this one may have."""
    off = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    by_size = F.transform(off, lambda more: F.transform(off, lambda shift: F.transform(
        F.sequence(F.lit(0), F.lit(2)), lambda number: _part(name, F.length(name) + more, number, shift)
    )))
    return F.array_compact(F.array_distinct(F.flatten(F.flatten(by_size))))


def misspelled_people(people: DataFrame) -> DataFrame:
    """name_key, titles, suggestion, suggested_titles and distance for people (name_key, titles) with a likelier spelling.

    The suggested person has more titles and differs by one or two characters inserted, deleted or replaced, at most a fifth
    of the longer name. Of several the nearest counts, then the one with most titles, then the first in byte order.
    """
    names = people.select("name_key", "titles").checkpoint()
    name, long = F.col("name_key"), F.length("name_key") >= PARTS_FROM
    none = F.array().cast("array<string>")
    remnants = F.transform(_remnants(name), lambda r: F.xxhash64(r))

    def filed(parts: Column) -> DataFrame:
        keys = F.concat(remnants, F.transform(F.when(long, parts).otherwise(none), lambda p: F.xxhash64(F.lit("part"), p)))
        return names.select("name_key", "titles", F.explode(keys).alias("key"))

    known = filed(_own_parts(name)).select("key", F.col("name_key").alias("suggestion"), F.col("titles").alias("suggested_titles"))
    pairs = filed(_parts_of_others(name)).join(known, "key").where("suggested_titles > titles").drop("key").distinct()
    longer = F.greatest(F.length("name_key"), F.length("suggestion"))
    near = pairs.withColumn("distance", F.levenshtein("name_key", "suggestion", MOST_EDITS)).where(
        (F.col("distance") > 0) & (F.col("distance") * CHARACTERS_PER_EDIT <= longer)
    )
    best = near.groupBy("name_key", "titles").agg(F.min(F.struct("distance", -F.col("suggested_titles"), "suggestion", "suggested_titles")).alias("best"))
    return best.select("name_key", "titles", "best.suggestion", "best.suggested_titles", "best.distance")
