"""Chat conversations as training texts, with the parts a model learns from.

A template says how a turn is marked, which roles may follow each other and
whose words are learned.  Texts may contain the template's own control
strings: a backslash breaks them up, and reading a formatted text takes it out
again.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the order of roles and the roles that are learned.

    A turn reads ``start role between text end``.  ``order`` maps a state and
    the role of the next turn to the state after it; it begins at ``"start"``.
    ``reserved`` names further strings that texts may not hold unbroken, as
    tokenizers read them as control tokens.
    """

    start: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked",
        ("instructed", "user"): "asked", ("asked", "assistant"): "answered",
        ("answered", "user"): "asked"})
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def controls(self) -> tuple[str, ...]:
        return (self.start, self.between, self.end, *self.reserved)

    def __post_init__(self):
        """Refuse control strings that a text's end and a mark could form together."""
        firsts = {c[0] for c in self.controls()}
        for control in self.controls():
            if len(control) < 2 or "\\" in control or firsts & set(control[1:]):
                raise ValueError(f"{control!r} can't be told from text: control strings need two characters or "
                                 "more, no backslash, and a first character that none holds further on")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash and put one after the first character of each control string."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(text, rf"\\|{starts}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _last_state(roles: Column, template: ChatTemplate) -> Column:
    """State of the template's machine after all roles; ``refused`` once a role comes out of turn."""
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.order.items()
                           for x in (f"{state} {role}", after)])
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(" "), role)), F.lit("refused")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: its text in segments, and whether its roles are in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``segments`` (``text`` and ``learned``; joined, they are the formatted
    text), ``state`` (where the order of roles ends, ``refused`` if a role comes out of turn) and
    ``in_order``.  Conversations out of order are formatted too; the caller decides.

    Turns go by ``turn`` (NULL last), then role, then text, so repeated rows stay in and ties
    have one order.  NULL roles and texts count as empty.  Rows without ``conv_id`` form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"), role.alias("role"),
        escape(text, template).alias("text")).alias("turn"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learned"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        mark(F.concat(F.lit(template.start), escape(t.role, template), F.lit(template.between))),
        F.struct(t.text.alias("text"), t.role.isin(*template.learned).alias("learned")),
        mark(F.lit(template.end)))))
    state = _last_state(F.col("turns.role"), template)
    return grouped.select("conv_id", segments.alias("segments"), state.alias("state")).withColumn(
        "in_order", F.col("state") != "refused")


def formatted_text(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(segments.text, "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns (``role``, ``text``) of a formatted text, as they were before formatting."""
    pieces = F.split(text, re.escape(template.end))
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    role = lambda piece: F.substring_index(piece, template.between, 1)
    skipped = len(template.start)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substr(role(p), F.lit(skipped + 1))).alias("role"),
        unescape(F.substr(p, F.length(role(p)) + len(template.between) + 1)).alias("text")))


def read_learned(segments: Column) -> Column:
    """Texts under the loss mask, as they were before formatting, joined without a break."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and describe what can be read back from them.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` of the learned text; ``formatted_chars``; ``state`` and
    ``in_order`` as in :func:`format_conversations`.
    """
    read = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments"))).select(
        "conv_id", "state", "in_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        read_learned(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "state", "in_order")
