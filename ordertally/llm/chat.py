r"""Chat transcripts as training text, in DataFrame expressions only.

A formatted conversation reads

    <|turn|>user<|text|>first question<|next|>and another<|end|>
    <|turn|>assistant<|text|>the answer<|end|>

Adjacent turns of one role form one block; ``<|next|>`` keeps them apart. Where
a text itself holds ``<|``, a backslash is put between the two characters (one
more if there are some already), so control strings occur only as such and the
texts can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def format_conversations(turns: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (key, turn, role, text): ``formatted`` and its ``segments``.

    The segments, joined, are the formatted text. Each says whether it is
    ``trained`` on: the texts of ``trained_role`` are, control strings never.
    Null roles and texts become empty. Turns with equal numbers are ordered by role, then text;
    repeated rows stay, and turns without a number come first.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.select(key, row.alias("row")).groupBy(key).agg(F.sort_array(F.collect_list("row")).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]
    opening = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    starts = sorted_turns.withColumn("starts", opening)

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", start + 1, end - start), lambda t: t["text"])
        return F.struct(role_at(start).alias("role"), texts.alias("texts"))

    def segments(merged: Column) -> Column:
        plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
        texts = F.transform(merged["texts"], lambda text, i: F.array(
            plain(F.when(i == 0, F.concat(F.lit(TURN), escape(merged["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))),
            F.struct(escape(text).alias("text"), (merged["role"] == trained_role).alias("trained")),
        ))
        return F.concat(F.flatten(texts), F.array(plain(F.lit(END))))

    merged = starts.select(key, F.transform("starts", block).alias("blocks"))
    made = merged.select(key, F.flatten(F.transform("blocks", segments)).alias("segments"))
    return made.select(key, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Restore ``turns`` (role and text, in order) from ``formatted``, and ``trained``, the texts that are trained on, from the segments."""

    def block_turns(block: Column) -> Column:
        parts = _split(block, TEXT)
        role = unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30))
        return F.transform(_split(parts[1], NEXT), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(_split(F.col("formatted"), END), lambda block: block != "")
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    return formatted.select(key, F.flatten(F.transform(blocks, block_turns)).alias("turns"), trained.alias("trained"), "formatted")


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format conversations, read them back, and give sizes and digests of what was restored."""
    restored = read_conversations(format_conversations(turns, key), key)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return restored.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
