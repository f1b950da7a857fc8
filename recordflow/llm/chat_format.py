"""Chat turns as one training text per conversation, with DataFrame expressions only.

The template opens a block for each run of turns of one role, parts the turns
inside it by ``[]`` and closes the conversation:

    <s><user>first question[]second question<assistant>answer</s>

Texts and role names cannot break it: ``&``, ``<``, ``>``, ``[`` and ``]``
inside them are written as named entities, which reading turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END, NEXT = "<s>", "</s>", "[]"
LEARNED_ROLE = "assistant"
# The ampersand comes first when escaping and last when reading.
ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&lsqb;"), ("]", "&rsqb;")]


def escape(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, the ``formatted`` text and its ``loss_mask``.

    The mask has the character range (``start``, ``end``, from 0, the end not
    included) of every assistant text, in order; a model learns those and no
    other characters.  Turns are ordered by number, then role and text; null
    numbers come first and repeated rows stay.  A null text or role is empty,
    and rows without a key form one conversation.  An empty table gives no
    rows.  The turns of a conversation meet in one row, since they become one
    text; conversations spread over all tasks.
    """
    said = turns.select(F.col(key), F.col(turn).alias("_turn"), *(escape(F.coalesce(F.col(c), F.lit(""))).alias(n) for c, n in ((role, "_role"), (text, "_text"))))
    order = Window.partitionBy(key).orderBy("_turn", "_role", "_text")
    same = F.coalesce(F.lag("_role").over(order) == F.col("_role"), F.lit(False))
    mark = F.when(same, F.lit(NEXT)).otherwise(F.concat(F.lit("<"), F.col("_role"), F.lit(">")))
    marked = said.withColumns({"_number": F.row_number().over(order), "_mark": mark})
    size = F.length("_mark") + F.length("_text")
    end = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) + len(BEGIN)
    placed = marked.withColumn("_end", end)
    part = F.struct("_number", F.concat("_mark", "_text").alias("part"), (F.col("_end") - F.length("_text")).alias("start"), F.col("_end").alias("end"), (F.col("_role") == LEARNED_ROLE).alias("learned"))
    chats = placed.groupBy(key).agg(F.sort_array(F.collect_list(part)).alias("parts"))
    formatted = F.concat(F.lit(BEGIN), F.array_join(F.transform("parts", lambda p: p["part"]), ""), F.lit(END))
    mask = F.transform(F.filter("parts", lambda p: p["learned"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    return chats.select(key, formatted.alias("formatted"), mask.alias("loss_mask"))


def under_mask(formatted: Column, mask: Column) -> Column:
    """The texts that a loss mask covers, in order and unescaped."""
    return F.transform(mask, lambda r: unescape(F.substring(formatted, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text in order, as an array of structs of ``role`` and ``text``."""
    inner = F.substring(formatted, F.lit(len(BEGIN) + 2), F.length(formatted) - len(BEGIN) - len(END) - 1)

    def block(part: Column) -> Column:
        role = F.substring_index(part, ">", 1)
        texts = F.split(F.substring(part, F.length(role) + 2, F.length(part)), r"\[\]")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.split(inner, "<"), block))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed.  ``loss_chars`` and ``loss_sha256`` cover what a model learns:
    all text under the loss mask, joined without marks.
    """
    read = format_chats(turns).withColumn("read", read_turns(F.col("formatted")))
    learned = F.array_join(under_mask(F.col("formatted"), F.col("loss_mask")), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
