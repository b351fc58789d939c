"""Licence notices and texts in documents, by Dice similarity over word bigrams.

A passage of a text is compared with a licence template of as many words, after both are lower-cased
and stripped of punctuation, so it matters neither where a notice stands in a line nor how it is wrapped.
Dice similarity is twice the shared bigrams over the sum of both sets' sizes. It reaches a threshold only
if a certain number of the template's bigrams are shared. So one of the others and one more must occur:
these few are the template's anchors. Texts without any anchor are left out by one regular expression,
texts shorter than the fewest shared bigrams by their size, and an anchor that does occur tells where in the text
its template would start.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.licence_texts import WORDINGS

THRESHOLD = 0.8
BETWEEN_WORDS = r"[^\p{L}\p{N}]++"


class Template(NamedTuple):
    licence: str
    n_words: int
    pairs: list[str]
    #: The fewest bigrams that a passage at the threshold shares.
    fewest: int
    #: Bigrams of which such a passage holds at least one, with their first places.
    anchors: dict[str, int]


def template(licence: str, wording: str, threshold: float) -> Template:
    """Longer bigrams, and those that occur once, are the better anchors, as they are rarer in other texts."""
    words = re.findall(r"[^\W_]+", wording.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    times = Counter(pairs)
    fewest = math.ceil(threshold / (2 - threshold) * len(times) - 1e-9)
    rarest = sorted(times, key=lambda pair: (times[pair], -len(pair), pair))
    return Template(licence, len(words), list(times), fewest, {p: pairs.index(p) for p in rarest[:len(times) - fewest + 1]})


def anchor_pattern(anchors: Iterable[str]) -> str:
    """Finds any of the bigrams in a lower-case text; those with the same first word share a branch."""
    following: dict[str, set[str]] = {}
    for pair in anchors:
        first, second = pair.split(" ")
        following.setdefault(first, set()).add(second)
    branches = (f"{first}{BETWEEN_WORDS}(?:{'|'.join(sorted(seconds))})" for first, seconds in sorted(following.items()))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(branches)})(?![\p{{L}}\p{{N}}])"


def word_pairs(words: Column) -> Column:
    """Each word with the next one; null for the last."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def scored_passages(docs: DataFrame, templates: list[Template], threshold: float) -> DataFrame:
    """Passages of the texts (``id``, ``text``) at the threshold: id, digest, licence, start, end and score."""
    session = docs.sparkSession
    anchors = session.createDataFrame(
        [(pair, at, n) for n, t in enumerate(templates) for pair, at in t.anchors.items()], "pair string, at int, template int"
    )
    wordings = session.createDataFrame(
        [(n, t.licence, t.n_words, t.fewest, t.pairs) for n, t in enumerate(templates)],
        "template int, licence string, n_words int, fewest int, template_pairs array<string>",
    )
    spoken = docs.where(F.col("text").rlike(anchor_pattern({p for t in templates for p in t.anchors})))
    words = spoken.select(
        "id", F.xxhash64("text").alias("digest"), F.array_remove(F.split("text", BETWEEN_WORDS), "").alias("words")
    )
    placed = words.select("id", "digest", "words", F.posexplode(word_pairs(F.col("words"))).alias("place", "pair"))
    start = F.col("place") - F.col("at")
    first = F.greatest(start, F.lit(0))
    passages = (
        placed.join(F.broadcast(anchors), "pair").join(F.broadcast(wordings), "template")
        .where(F.size("words") > F.col("fewest"))
        .select(
            "id", "digest", "licence", "template_pairs", first.alias("start"),
            F.slice("words", first + 1, start + F.col("n_words") - first).alias("passage"),
        )
    )
    own = passages.withColumn("pairs", F.array_distinct(F.array_compact(word_pairs(F.col("passage")))))
    shared = F.size(F.array_intersect("pairs", "template_pairs"))
    scored = own.select(
        "id", "digest", "licence", "start", (F.col("start") + F.size("passage")).alias("end"),
        (2 * shared / (F.size("pairs") + F.size("template_pairs"))).alias("score"),
    )
    return scored.where(F.col("score") >= threshold)


def closest_licences(passages: DataFrame) -> DataFrame:
    """Of overlapping passages with different licences, those that no closer one overlaps.

    Passages are first put into groups that overlap in a chain. A group keeps one passage
    per licence, so what is compared pairwise is never more than the number of licences.
    """
    text = ["id", "digest"]
    in_order = Window.partitionBy(*text).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = passages.withColumn("opens", F.when(F.col("start") < before, 0).otherwise(1))
    chained = opened.withColumn("chain", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    best = chained.groupBy(*text, "chain", "licence").agg(
        F.max(F.struct("score", (F.col("end") - F.col("start")).alias("length"), (-F.col("start")).alias("back"))).alias("best")
    )
    found = F.struct("best.score", "best.length", "licence", (-F.col("best.back")).alias("start"))

    def hidden(one: Column, all_found: Column) -> Column:
        return F.exists(all_found, lambda other: (
            (other > one) & (other["start"] < one["start"] + one["length"]) & (one["start"] < other["start"] + other["length"])
        ))

    groups = best.groupBy(*text, "chain").agg(F.collect_list(found).alias("found"))
    return groups.select("id", F.explode(F.filter("found", lambda one: ~hidden(one, F.col("found")))).alias("match"))


def licence_matches(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    templates: Mapping[str, Iterable[str]] = WORDINGS, threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document and licence found: id, licence, score, start and end of the closest passage.

    ``start`` and ``end`` count words (runs of letters and digits) from 0, end exclusive. Where passages like
    different licences overlap, only the closest counts; of equally close ones the longest, then the last by
    name. Of one licence's passages the first of the closest is given. Documents without a licence, or without
    text, have no row, and repeated rows give one. ``templates``, wordings by licence, is a fixed small
    collection that every task receives; a wording needs at least two words.
    """
    known = [template(licence, wording, threshold) for licence, wordings in templates.items() for wording in wordings]
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    passages = scored_passages(docs.select(F.col(id_col).alias("id"), text.alias("text")), known, threshold)
    best = closest_licences(passages).groupBy("id", "match.licence").agg(
        F.max(F.struct("match.score", "match.length", (-F.col("match.start")).alias("back"))).alias("best")
    )
    start = -F.col("best.back")
    return best.select(
        F.col("id").alias(id_col), "licence", "best.score", start.alias("start"), (start + F.col("best.length")).alias("end")
    )
