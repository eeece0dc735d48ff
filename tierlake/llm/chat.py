"""Formatting conversations for training, with SQL functions only.

A template says how turns are marked, which roles may follow one another and
whose texts are trained on. Control strings inside of texts are broken up by a
reversible escape, so that no text can pretend to be a turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before a role, before its text and after it; allowed turns; roles under the loss.

    ``follows`` lists the roles that may come after each role, with ``""`` for
    the beginning; a conversation has to end with one of ``last``.
    ``reserved`` are control strings of other templates that texts must not
    contain either.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        r"""Write ``\`` as ``\\`` and put ``\.`` behind the first character of each control string."""
        controls = "|".join(re.escape(c) for c in (self.start, self.middle, self.end, *self.reserved))
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(doubled, f"(?s)(?={controls})(.)", r"$1\\.")

    def unescape(self, text: Column) -> Column:
        """The text as it was before :meth:`escape`."""
        return F.regexp_replace(text, r"\\(?:(\\)|\.)", "$1")

    def turns(self, formatted: str, part: int) -> Column:
        """Roles (``part`` 1) or texts (2) of all turns, read back from the formatted conversation."""
        marks = [re.escape(m) for m in (self.start, self.middle, self.end)]
        found = F.regexp_extract_all(formatted, F.lit("(?s){}(.*?){}(.*?){}".format(*marks)), F.lit(part))
        return F.transform(found, self.unescape)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id``, ``valid``, ``segments`` (``text``, ``loss``) and ``formatted`` for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by number, then role and text; a NULL number comes first and a
    NULL role or text is empty. Conversations whose roles break the rules are
    formatted too, but not ``valid``. A repeated row is a repeated turn.
    A conversation is one training text, so its turns come together in one row.
    """
    filled = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    moves = {f"{before}>{role}": role for before, roles in template.follows.items() for role in roles}
    allowed = F.create_map(*[F.lit(x) for move in moves.items() for x in move])
    final = F.aggregate("said", F.lit(""), lambda state, turn: F.coalesce(
        allowed[F.concat(state, F.lit(">"), turn["role"])], F.lit("out of order")))

    def parts(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle))
        return F.array(piece(head, F.lit(False)),
                       piece(template.escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
                       piece(F.lit(template.end), F.lit(False)))

    return (whole.select("conv_id", final.isin(*template.last).alias("valid"),
                         F.flatten(F.transform("said", parts)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and checksums of formatted conversations, all read back from the output.

    ``turns_sha256`` covers role and text of each turn, with a line feed after
    either; ``loss_sha256`` covers the texts under the loss, one after another.
    """
    done = format_conversations(turns, template)
    said = F.zip_with(template.turns("formatted", 1), template.turns("formatted", 2),
                      lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    read = done.select("conv_id", "valid", "formatted", said.alias("said"), trained.alias("trained"))
    return read.select("conv_id", F.size("said").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
