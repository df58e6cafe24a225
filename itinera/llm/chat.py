"""Chat formatting: conversations as training text with a loss mask.

A template states, for each role, what stands before and after its text and
whether its text is learned.  A finite-state machine over the roles tells
whether the turns come in a valid order.  The output is a list of segments,
text with a loss flag, which joined give the formatted conversation.

Control strings of the template may occur in texts.  They are made harmless
by a backslash after their first character; where backslashes already stand
there, one more is added, so every text can be read back unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What marks a turn, which roles are learned, and which role may follow which.

    ``open``, ``role_end`` and ``close`` are control strings; each begins
    with a character that occurs in it only once.
    """

    open: str = "<|turn|>"
    role_end: str = "<|text|>"
    close: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    # State, then role and next state; a state is the role of the last turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def _inside(self) -> str:
        """Pattern of the place after a control string's first character, with the backslashes there."""
        marks = [self.open, self.role_end, self.close]
        return "|".join(rf"(?<={re.escape(m[0])})%s(?={re.escape(m[1:])})" for m in marks)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside().replace("%s", r"\\*+"), r"\\$0")

    def unescape(self, text: Column) -> Column:
        one = self._inside().replace("%s", r"\\(?=\\*+%s)")
        for mark in (self.open, self.role_end, self.close):
            one = one.replace(rf"(?=\\*+%s)(?={re.escape(mark[1:])})", rf"(?=\\*+{re.escape(mark[1:])})", 1)
        return F.regexp_replace(text, one, "")


def valid_order(roles: Column, template: Template) -> Column:
    """Whether the machine accepts the ``roles`` in turn; a null or unknown role ends in failure."""
    def step(state: Column, role: Column) -> Column:
        after = F.lit("failed")
        for last, allowed in template.follows.items():
            after = F.when((state == last) & role.isin(*allowed), role).otherwise(after)
        return after

    return F.aggregate(roles, F.lit("start"), step) != "failed"


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments`` and the ``formatted`` text.

    Turns are put in order by ``turn``, then role and text where a number
    repeats; repeated rows are turns of their own.  A null text or role is
    empty.  Conversations with an invalid order are formatted too and
    marked.  Rows without a ``conv_id`` form one conversation.
    """
    empty = lambda c: F.coalesce(c, F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), template.escape(empty(t["role"])), F.lit(template.role_end))
        learned = empty(t["role"]).isin(*template.learned)
        return F.array(part(head, F.lit(False)), part(template.escape(empty(t["text"])), learned),
                       part(F.lit(template.close), F.lit(False)))

    return (chats.select("conv_id", valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
                         F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Array of ``role`` and ``text`` read back from a formatted conversation."""
    pieces = F.split(formatted, re.escape(template.open))
    def turn(piece: Column) -> Column:
        mark = F.instr(piece, template.role_end)
        start = mark + len(template.role_end)
        text = F.substring(piece, start, F.length(piece) - start + 1 - len(template.close))
        return F.struct(template.unescape(F.substring(piece, F.lit(1), mark - 1)).alias("role"),
                        template.unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of all turns and of the learned text, read back from the formatted conversations."""
    chats = format_chats(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return (chats.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                         learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"), "valid")
            .select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid"))
