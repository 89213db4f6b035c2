"""Chat formatting: a finite-state machine over roles and a declarative template.

A conversation becomes a list of text segments, each with a loss flag. Control
strings inside roles and texts are escaped, so the formatted text can be split
back into the turns it was made from.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned from and which turn orders are valid.

    ``moves`` maps (state, role) to the next state; a missing pair makes the
    conversation invalid. ``final`` are the states in which one may end.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: Mapping[tuple[str, str], str] = field(
        default_factory=lambda: {
            (START, "system"): "system",
            (START, "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which ``<|`` cannot occur."""
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("<|"), F.lit("%3C|"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("%0A"))


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape`` and ``escape_role``."""
    for code, plain in (("%3C|", "<|"), ("%0A", "\n"), ("%25", "%")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, valid``.

    ``segments`` is an array of (text, loss); ``formatted`` is their
    concatenation. Turns stand in order of ``turn``; ties in order of role and
    text, and repeated rows stay repeated. A null role or text counts as
    empty. Conversations whose turn order the state machine rejects are
    formatted all the same, with ``valid`` false. A conversation is one output
    row and must fit one.
    """
    entry = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.select("conv_id", entry.alias("entry")).groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.begin), escape_role(t["role"]), F.lit("\n")), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )

    def step(state: Column, turn: Column) -> Column:
        after = F.lit(INVALID)
        for (old, role), new in template.moves.items():
            after = F.when((state == old) & (turn["role"] == role), F.lit(new)).otherwise(after)
        return after

    formatted = chats.withColumns({"segments": segments, "_state": F.aggregate("turns", F.lit(START), step)})
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return formatted.select("conv_id", "segments", text.alias("formatted"), F.col("_state").isin(*template.final).alias("valid"))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, r"\Q" + template.end + r"\E")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = len(template.begin)

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, F.lit(head + 1), F.char_length(part)), "\n", 1)
        text = F.substring(part, F.char_length(role) + head + 2, F.char_length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def formatted_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Sizes and digests of each formatted conversation, read back from the formatted text and its segments."""
    chats = format_chats(turns, template).withColumn("_turns", read_turns(F.col("formatted"), template))
    whole = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    chats = chats.withColumns({"_whole": whole, "_learned": learned})
    return chats.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.col("_whole").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
