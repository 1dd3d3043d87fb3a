"""Chat formatting: records of many layouts become turns, and turns become marked training text.

A record is a VARIANT value (parsed JSON, or a row made a variant object). Of
the field paths that layouts use, those it has are hashed to its schema
fingerprint, which selects a declarative layout; other fields don't matter.
All of it runs as DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with a role and a text field."""

    name: str
    path: str
    role: str
    text: str

    def fields(self) -> tuple[list[str], list[str]]:
        return [self.path], [f"{self.path}[0].{self.role}", f"{self.path}[0].{self.text}"]

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<{self.role}:string,{self.text}:string>>"
        return F.transform(
            F.try_variant_get(record, self.path, kind),
            lambda m: F.struct(_known_role(m[self.role]).alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text")),
        )


@dataclass(frozen=True)
class Fields:
    """One field for each turn; the ``optional`` ones may be absent. Fields of one role in a row make one turn."""

    name: str
    parts: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def fields(self) -> tuple[list[str], list[str]]:
        return [p for p, _ in self.parts if p not in self.optional], list(self.optional)

    def turns(self, record: Column) -> Column:
        turns, at = [], 0
        while at < len(self.parts):
            role = self.parts[at][1]
            same = [p for p, r in self.parts[at:] if r == role]
            texts = [F.try_variant_get(record, p, "string") for p in same]
            needed = any(p not in self.optional for p in same)
            text = F.concat_ws("\n", *[F.when(t != "", t) for t in texts])
            turn = F.struct(F.lit(role).alias("role"), text.alias("text"))
            turns.append(turn if needed else F.when(text != "", turn))
            at += len(same)
        return F.filter(F.array(*turns), lambda t: t.isNotNull())


LAYOUTS = (
    Messages("messages", "$.messages", "role", "content"),
    Messages("conversations", "$.conversations", "from", "value"),
    Fields(
        "instruction",
        (("$.system", "system"), ("$.instruction", "user"), ("$.input", "user"), ("$.output", "assistant")),
        ("$.system", "$.input"),
    ),
    Fields("prompt and completion", (("$.prompt", "user"), ("$.completion", "assistant"))),
    Fields("prompt and response", (("$.system_prompt", "system"), ("$.prompt", "user"), ("$.response", "assistant")), ("$.system_prompt",)),
    Fields("question and answer", (("$.question", "user"), ("$.answer", "assistant"))),
)

#: Other names for the roles.
ROLES = {"human": "user", "gpt": "assistant"}


def _known_role(role: Column) -> Column:
    out = F.coalesce(role, F.lit(""))
    for name, known in ROLES.items():
        out = F.when(role == name, known).otherwise(out)
    return out


def _paths() -> list[str]:
    return sorted({p for layout in LAYOUTS for some in layout.fields() for p in some})


def fingerprint(record: Column) -> Column:
    """The MD5 of the record's known field paths, in order."""
    present = [F.when(F.try_variant_get(record, p, "variant").isNotNull(), p) for p in _paths()]
    return F.md5(F.concat_ws(",", *present).cast("binary"))


def _fingerprints(layout: Messages | Fields) -> list[str]:
    """The fingerprints of a layout with any of its optional fields."""
    needed, optional = layout.fields()
    some = [x for n in range(len(optional) + 1) for x in combinations(optional, n)]
    return [hashlib.md5(",".join(sorted([*needed, *x])).encode()).hexdigest() for x in some]


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text); both are null for a record of no known layout.

    A missing or null text is empty. A message without a role has the empty role.
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in ("layout", "turns")]
    own = F.col("_fingerprint")
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for x in LAYOUTS:
        fits = own.isin(_fingerprints(x))
        layout, turns = F.when(fits, x.name).otherwise(layout), F.when(fits, x.turns(F.col(record))).otherwise(turns)
    return records.withColumn("_fingerprint", fingerprint(F.col(record))).select(*kept, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Text without ``<|``: each ``<``, any number of ``=`` and ``|`` gets one more ``=``."""
    return F.regexp_replace(text, r"<(=*)\|", r"<=$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<=(=*)\|", r"<$1|")


def render(turns: Column) -> Column:
    """Segments (text, loss) that make the training text when joined; loss marks what an assistant says."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                segment(F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n")), no),
                segment(escape(t["text"]), t["role"] == "assistant"),
                segment(F.lit(TURN_END), no),
            ),
        )
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(TURN_END))
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def from_turn_rows(rows: DataFrame) -> DataFrame:
    """One record (conv_id, record) for each conversation of a table with a row for each turn, by ``turn``.

    Repeated rows stay. Rows without ``turn`` come first, ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Replace ``record`` by layout, segments (text, loss) and formatted, the training text."""
    found = canonical_turns(records, record).drop(record)
    return found.withColumn("segments", render(F.col("turns"))).drop("turns").withColumn("formatted", formatted_text(F.col("segments")))


def format_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turn rows, and sum up each conversation as read back from its formatted text."""
    done = format_chats(from_turn_rows(rows)).withColumn("_turns", read_turns(F.col("formatted")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return done.withColumn("_loss", loss).select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        digest(told).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        digest(F.col("_loss")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
