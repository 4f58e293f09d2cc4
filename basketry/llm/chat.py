"""Chat transcripts as training text with a loss mask, using only DataFrame functions.

A template names the marks around roles and texts and the order in which roles may
speak. Marks inside texts are escaped, so a formatted chat can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """All marks start with ``<|``, which escaping keeps out of roles and texts."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: From each state, the roles that may speak next; a role is also the state it leads to.
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)


TEMPLATE = ChatTemplate()


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes stand between already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    moves = F.create_map(*[F.lit(x) for state, roles in template.next_roles.items() for role in roles for x in (f"{state}>{role}", role)])
    return F.aggregate(turns, F.lit("start"), lambda state, t: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(">"), t["role"])), F.lit(INVALID)))


def format_chats(conversations: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation: (conv_id, valid_order, segments).

    Rows hold conv_id, turn, role and text. Turns are taken by number, null first, equal
    numbers by role and text; repeated rows are turns of their own, and null roles and
    texts count as empty. ``segments`` is an array of (text, loss); joined it is the
    training text. Only the texts of learned roles have loss. Conversations in which roles
    speak out of order are formatted too, with ``valid_order`` false. A conversation is one
    training example, so its turns come together in one row.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        before = F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.text))
        return F.array(segment(before, F.lit(False)), segment(escaped(t["text"]), t["role"].isin(*template.learned)), segment(F.lit(template.end), F.lit(False)))

    return chats.select(
        "conv_id",
        _final_state(F.col("turns"), template).isin(*template.final).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns of a formatted text as an array of (role, text)."""

    def turn(part: Column) -> Column:
        at = F.instr(part, template.text)
        start = len(template.turn)
        return F.struct(
            unescaped(F.substring(part, F.lit(start + 1), at - start - 1)).alias("role"),
            unescaped(F.substring(part, at + len(template.text), F.length(part))).alias("text"),
        )

    parts = F.split(formatted, r"\Q" + template.end + r"\E", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def chat_digests(conversations: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Format all conversations and read them back, as a check that training text keeps every turn."""
    chats = format_chats(conversations, template).withColumn("formatted", joined(F.col("segments")))
    read = chats.select("conv_id", "valid_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
