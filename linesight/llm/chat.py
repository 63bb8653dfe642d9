"""Format conversations as training text with a loss mask.

A declarative template names the marks around a turn, the roles whose text
the model learns, and which role may follow which. Control strings inside a
text are escaped, so the output can always be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles and turn order of a chat format.

    A turn reads ``opening role separator text closing``. ``follows`` maps a
    state (the last role, or 'start') to the roles that may come next.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = " </turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        """The strings that must not occur in a text or role."""
        return [self.opening.strip(), self.separator.strip(), self.closing.strip()]

    def escape(self, text: Column) -> Column:
        """Replace backslashes and control strings by a backslash and a digit."""
        text = F.replace(text, F.lit("\\"), F.lit("\\0"))
        for k, control in enumerate(self.controls(), 1):
            text = F.replace(text, F.lit(control), F.lit(f"\\{k}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for k, control in enumerate(self.controls(), 1):
            text = F.replace(text, F.lit(f"\\{k}"), F.lit(control))
        return F.replace(text, F.lit("\\0"), F.lit("\\"))


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row per conversation: (conv_id, valid, segments).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    ``turn``, ties by role and text; a null role or text counts as empty, and
    repeated rows are repeated turns. ``segments`` is a list of (text, loss)
    whose texts, put together, are the training text. ``valid`` tells whether
    the roles follow the template's order to an end; other conversations are
    formatted all the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    steps = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.when(
        F.concat_ws(">", state, turn["role"]).isin(steps), turn["role"]).otherwise("wrong"))

    def segments(turn: Column) -> Column:
        mark = F.concat(F.lit(template.opening), template.escape(turn["role"]), F.lit(template.separator))
        return F.array(_segment(mark, F.lit(False)),
                       _segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
                       _segment(F.lit(template.closing), F.lit(False)))

    return rows.select("conv_id", state.isin(*template.last).alias("valid"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))


def read_turns(formatted: str | Column, template: ChatTemplate) -> Column:
    """The (role, text) turns of a training text."""
    parts = F.split(formatted, re.escape(template.closing).replace("\\\n", "\\n"))
    opening, separator = len(template.opening), template.separator

    def turn(part: Column) -> Column:
        end = F.instr(part, F.lit(separator))
        return F.struct(
            template.unescape(F.substring(part, F.lit(opening + 1), end - opening - 1)).alias("role"),
            template.unescape(F.substring(part, end + len(separator), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def training_text(segments: str | Column) -> Column:
    """All segments put together."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column, template: ChatTemplate) -> Column:
    """The unescaped text under the loss mask."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formats conversations and reads them back: turn count, digests and sizes of each."""
    template = template or ChatTemplate()
    rows = format_conversations(turns, template).withColumn("formatted", training_text("segments"))
    rows = rows.withColumns({"turns": read_turns("formatted", template), "learned": learned_text("segments", template)})
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(whole).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)
