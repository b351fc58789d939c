r"""Personal data in documents: finding it and masking it, in built-in column functions.

Every kind has a pattern that proposes spans and a test that confirms them: Luhn's sum for
payment cards, mod-97 for bank accounts, number ranges for addresses. Kinds that are certain
by form and checksum score 1. The weaker kinds start lower, and words close by, such as
``card`` or ``ssn``, lift them over ``MIN_SCORE``. A null text counts as empty.

Patterns use possessive repeats, and look behind themselves where a run of characters could
otherwise be tried from each of its positions: the matches are the same, yet long runs cost no
more than one pass and no deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.llm.plain_names import plainly_named

MIN_SCORE = 0.8
#: Characters on either side in which context words count.
CONTEXT_CHARS = 40
#: So many matches of a kind with context words, each of 11 characters or more, fill ``CONTEXT_CHARS``.
NEAR_MATCHES = 4


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes Luhn's sum: every second digit from the right counts double."""
    places = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")),
    )
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number gives 1 modulo 97, letters counting from A = 10."""
    bare = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    value = F.aggregate(
        moved, F.lit(0),
        lambda total, c: F.when(c.between("0", "9"), (total * 10 + c.cast("int")) % 97).otherwise((total * 100 + F.ascii(c) - 55) % 97),
    )
    return F.length(bare).between(15, 34) & (value == 1)


def length_between(text: Column, low: int, high: int) -> Column:
    return F.length(text).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the test a match must pass, and its score."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    #: Words that add ``lift`` to the score when they stand near the match.
    context: str = ""
    lift: float = 0.0
    #: A cheap test of the whole text, without which the pattern can't match.
    hint: str = "[0-9]"


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), hint="@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda m: F.forall(F.split(m, r"\."), lambda p: p.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$")),
        hint=r"[0-9]\.[0-9]",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.when(length_between(digits(m), 16, 19), luhn_valid(digits(m))),
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: length_between(digits(m), 8, 15), hint=r"\+[0-9]",
    ),
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        mod97_valid, hint="[A-Z]{2}[0-9]{2}",
    ),
    Kind(
        "short_card",
        r"(?<![0-9-])[0-9](?:[\x20-]?[0-9]){12,14}(?![0-9-])",
        lambda m: luhn_valid(digits(m)), 0.5, r"\b(?:card|credit|visa|amex|payment|carte|karte|tarjeta)\b", 0.4, "[0-9]{4}",
    ),
    Kind(
        "social_number",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.5, r"\b(?:ssn|social|security)\b", 0.4, "[0-9]{3}-[0-9]{2}",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Code points in a block of text, and bytes gathered before they join the result, when spans are masked.
BLOCK_CHARS = 500
TAIL_BYTES = 1 << 15
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in code points, end exclusive, in order.

    The texts between the matches give the offsets. They are summed into a string, as
    appending to an array would copy all earlier spans for each new one.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        return F.struct(
            (start + F.length(F.coalesce(piece["match"], F.lit("")))).alias("at"),
            F.concat(done["starts"], start.cast("string"), F.lit(",")).alias("starts"),
        )

    def starts(pieces: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))
        return F.split(F.aggregate(pieces, none, add, lambda done: done["starts"]), ",")

    def span(piece: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            near = F.concat_ws(" ", F.right(piece["before"], F.lit(CONTEXT_CHARS)), F.left(piece["after"], F.lit(CONTEXT_CHARS)))
            score = score + F.when(F.lower(near).rlike(kind.context), kind.lift).otherwise(0.0)
        start = piece["start"].cast("int")
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"),
            (start + F.length(piece["match"])).alias("end"), score.alias("score"),
        )

    def located(pieces: Column) -> Column:
        def joined(some: Column) -> Column:
            return F.array_join(F.transform(some, lambda p: F.concat(p["before"], F.coalesce(p["match"], F.lit("")))), "")

        before = after = F.array().cast("array<string>")
        if kind.context:
            before = F.transform(pieces, lambda p, i: F.concat(
                joined(F.slice(pieces, F.greatest(i + 1 - NEAR_MATCHES, F.lit(1)), F.least(i, F.lit(NEAR_MATCHES)))), p["before"]
            ))
            after = F.transform(pieces, lambda p, i: joined(F.slice(pieces, i + 2, F.lit(NEAR_MATCHES))))
        return F.arrays_zip(
            pieces["match"].alias("match"), before.alias("before"), after.alias("after"), starts(pieces).alias("start")
        )

    pieces = F.arrays_zip(matches.alias("match"), gaps.alias("before"))
    confirmed = F.filter(_with(pieces, located), lambda p: p["match"].isNotNull() & F.coalesce(kind.confirm(p["match"]), F.lit(False)))
    found = F.filter(F.transform(confirmed, span), lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), found).otherwise(F.from_json(F.lit("[]"), SPAN_TYPE))


def personal_data_spans(text: Column) -> Column:
    """All confirmed spans as an array of (kind, start, end, score), kind by kind.

    Spans of different kinds may overlap.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, empty where nothing is found."""
    return docs.select(id_col, personal_data_spans(F.col(text_col)).alias("spans"))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mask.

    Finding a place in a text means counting its characters from the start, and each addition to a result copies it.
    So the text is cut into blocks first, and additions gather in ``tail`` before they join the result.
    """

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        count = F.ceil(end / BLOCK_CHARS).cast("int") - first
        near = F.array_join(F.slice(blocks, first + 1, F.greatest(count, F.lit(0))), "")
        return F.substring(near, start - first * BLOCK_CHARS + 1, end - start)

    def masked(blocks: Column) -> Column:
        def mask(done: Column, span: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            full = F.octet_length(done["tail"]) > TAIL_BYTES
            tail = F.when(full, "").otherwise(done["tail"])
            fresh = span["start"] >= done["at"]
            return F.struct(
                F.greatest(done["at"], span["end"]).alias("at"),
                F.when(full, F.concat(done["text"], done["tail"])).otherwise(done["text"]).alias("text"),
                F.when(fresh, F.concat(tail, cut(blocks, done["at"], span["start"]), label)).otherwise(tail).alias("tail"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"), F.lit("").alias("tail"))
        return F.aggregate(by_start, start, mask, lambda done: F.concat(
            done["text"], done["tail"], F.substring(text, done["at"] + 1, F.length(text))
        ))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with(blocks, masked)).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked in their texts; texts without any stay as they are."""
    plain, (text,) = plainly_named(docs, text_col)
    found = plain.withColumn("spans", personal_data_spans(F.col(text)))
    return found.withColumn(text, masked_text(F.col(text), F.col("spans"))).drop("spans").toDF(*docs.columns)
