"""Chat records of many layouts brought into one, formatted for training and read back.

Records are JSON texts: prompts with a response, instructions with an output, or lists of messages. The
fingerprint of a record is a hash of its nested field paths, whatever the values. It picks the ``Layout`` that
tells where the turns stand, so a further kind of record needs a further entry in ``LAYOUTS`` only.

A formatted chat marks its turns with control strings. Where a text holds such a string, of this template
or a common other one, a backslash after the first character disarms it; reading takes it out again.
"""

from __future__ import annotations

import itertools
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows the first character of a control string, after any backslashes.
CONTROL = r"(?=\\*(?:\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>))"
LOSS_ROLE = "assistant"
TURNS = "array<struct<role: string, text: string>>"
TURNS_ARROW = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class Layout:
    """Where records of a kind keep their turns.

    Either ``turns`` names a role and the fields whose texts make it up, one per line, for each turn; or ``messages``
    names a list whose items have the fields ``role`` and ``text``. Fields in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> list[int]:
        """The fingerprint of each set of field paths that the layout covers."""
        if self.messages:
            items = [{self.role: "", self.text: ""}, {self.text: ""}, {self.role: ""}]
            return [fingerprint({self.messages: []}), *(fingerprint({self.messages: [item]}) for item in items)]
        needed = {f for _, fields in self.turns for f in fields if f not in self.optional}
        more = itertools.chain.from_iterable(itertools.combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [fingerprint(dict.fromkeys([*needed, *extra])) for extra in more]

    def read(self, record: dict) -> list[dict[str, str | None]]:
        """The turns of a record; a field that is null gives no turn, a message without text an empty one."""
        if self.messages:
            messages = [(m.get(self.role), m.get(self.text)) for m in record[self.messages]]
            return [{"role": self.roles.get(plain(role), plain(role)), "text": plain(text) or ""} for role, text in messages]
        texts = [(role, [plain(record.get(f)) for f in fields]) for role, fields in self.turns]
        return [{"role": role, "text": "\n".join(t for t in parts if t is not None)} for role, parts in texts if any(t is not None for t in parts)]


def plain(value: object) -> str | None:
    """A value as text; half a surrogate pair, which no text can hold, becomes a question mark."""
    return None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode(errors="replace").decode()


def field_paths(value: object, at: str = "") -> set[str]:
    """The paths of all fields in a record; the items of a list count as one, names are quoted."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{json.dumps(name)}") for name, v in value.items())) or {f"{at}{{}}"}
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[*]") for v in value)) or {f"{at}[]"}
    return {at}


def fingerprint(record: object) -> int:
    """A hash of a record's nested field paths."""
    return xxhash.xxh64_intdigest("\n".join(sorted(field_paths(record)))) - (1 << 63)


LAYOUTS = (
    Layout("prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", turns=(("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",)),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
)


def canonical_turns(records: DataFrame, json_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records with their ``fingerprint``, the name of their ``layout``, and ``turns`` of role and text.

    A record of no known layout has neither layout nor turns, nor has one that is null or no JSON, whose fingerprint is
    null, too. Counting the fingerprints shows which layouts are missing.
    """
    by_fingerprint = {key: layout for layout in layouts for key in layout.fingerprints()}

    @F.arrow_udf(f"struct<fingerprint: bigint, layout: string, turns: {TURNS}>")
    def parsed(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            try:
                record = json.loads(text or "")
            except ValueError:
                found.append((None, None, None))
                continue
            key = fingerprint(record)
            layout = by_fingerprint.get(key)
            found.append((key, layout and layout.name, layout and layout.read(record)))
        types = (pa.int64(), pa.string(), TURNS_ARROW)
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=["fingerprint", "layout", "turns"])

    known = records.withColumn("parsed", parsed(F.col(json_col)))
    return known.withColumns({c: F.col(f"parsed.{c}") for c in ("fingerprint", "layout", "turns")}).drop("parsed")


def disarmed(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])" + CONTROL, r"$1\\")


def rearmed(text: str) -> str:
    return re.sub(r"([<\[])\\" + CONTROL, r"\1", text)


def formatted_chats(chats: DataFrame, turns_col: str = "turns") -> DataFrame:
    """The chats with their ``formatted`` text and its ``loss_runs``, null where there are no turns.

    loss_runs is the mask of what a model learns to say, the assistant's texts: the lengths, in code points, of the
    stretches outside and inside the loss in turn, starting outside. A null role or text is an empty one.
    """
    safe = F.transform(turns_col, lambda t: F.struct(t["role"].alias("own"), disarmed(t["role"]).alias("role"), disarmed(t["text"]).alias("text")))

    def runs(turn: Column) -> Column:
        head, text = F.length(turn["role"]) + len(START + MIDDLE), F.length(turn["text"])
        whole = F.array(head + text + len(END), F.lit(0))
        return F.when(turn["own"] == LOSS_ROLE, F.array(head, text, F.lit(len(END)), F.lit(0))).otherwise(whole)

    written = F.transform("safe", lambda t: F.concat(F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END)))
    return chats.withColumn("safe", safe).withColumns(
        {"formatted": F.array_join(written, ""), "loss_runs": F.flatten(F.transform("safe", runs))}
    ).drop("safe")


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted chat."""
    parts = (turn.removesuffix(END).split(MIDDLE) for turn in formatted.split(START)[1:])
    return [{"role": rearmed(role), "text": rearmed(text)} for role, text in parts]


def loss_text(formatted: str, runs: list[int]) -> str:
    """All text inside the loss, as it was before formatting."""
    edges = list(itertools.accumulate(runs, initial=0))
    return "".join(rearmed(formatted[a:b]) for a, b in zip(edges[1::2], edges[2::2]))


def read_chats(chats: DataFrame) -> DataFrame:
    """The rows with ``turns`` and ``loss_text`` read back from ``formatted`` and ``loss_runs``; null for a null text."""

    @F.arrow_udf(f"struct<turns: {TURNS}, loss_text: string>")
    def back(texts: pa.Array, runs: pa.Array) -> pa.Array:
        turns = [None if t is None else read_turns(t) for t in texts.to_pylist()]
        said = [None if t is None else loss_text(t, r) for t, r in zip(texts.to_pylist(), runs.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(turns, TURNS_ARROW), pa.array(said, pa.string())], names=["turns", "loss_text"])

    read = chats.withColumn("back", back("formatted", "loss_runs"))
    return read.withColumns({c: F.col(f"back.{c}") for c in ("turns", "loss_text")}).drop("back")
