"""Chat formatting from event logs.

A conversation is stored as events in order of ``seq``: new messages, streamed
additions, edits, and regenerated answers. Folding the events gives the final
messages, which are rendered with markers for turns. Strings in a text that a
tokenizer would take for markers are escaped and can be restored exactly. Only
SQL expressions are used.

Event columns: conv_id; seq; turn, the place of the message in the
conversation; kind; role; text. Kinds:

- ``message``: starts the message of a turn with a text.
- ``delta``: adds text to the end of it.
- ``edit``: replaces its text.
- ``regenerate``: starts the message of a turn anew and drops all later turns
  that exist at that time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Strings that tokenizers of common chat models treat as control tokens.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Escaped forms. The ampersand comes last when texts are restored.
ESCAPES = (("<", "&lt;"), ("[", "&#91;"), ("\n", "&#10;"), ("&", "&amp;"))


def escape(text: Column) -> Column:
    """Break up control strings; escapes that the text has itself are escaped too."""
    own = "|".join(code[1:] for _, code in ESCAPES)
    text = F.regexp_replace(text, f"&(?={own})", "&amp;")
    for char, code in ESCAPES[:2]:
        rest = "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == char)
        text = F.regexp_replace(text, f"{re.escape(char)}(?={rest})", code)
    return text


def restore(text: Column) -> Column:
    """The text before ``escape``."""
    for char, code in ESCAPES:
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages: conv_id, turn, role, text.

    Null texts and roles are empty. Deltas and edits of a turn without a
    message are ignored, as are those of a dropped turn. Events of equal seq
    are taken in order of kind and text.
    """
    message = Window.partitionBy("conv_id", "turn")
    order = message.orderBy("seq", "kind", "text")
    starts = F.col("kind").isin("message", "regenerate")
    rows = events.select("conv_id", "turn", "seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    rows = (rows.withColumn("at", F.row_number().over(order))
            .withColumn("begun", F.max(F.when(starts, F.col("at"))).over(message))
            .withColumn("reset", F.max(F.when(F.col("kind") != "delta", F.col("at"))).over(message))
            .where("begun is not null"))
    live = F.col("at") >= F.col("reset")
    turns = rows.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("at") == F.col("begun"), F.struct("seq", "role"))).alias("begin"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"),
        F.sort_array(F.collect_list(F.when(live, F.struct("at", "text")))).alias("parts"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (turns.withColumn("dropped", F.max("redone").over(earlier))
            .where("dropped is null or begin.seq > dropped")
            .select("conv_id", "turn", "begin.role", F.array_join("parts.text", "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` holds start and end, in characters, of every assistant text
    in ``formatted``; a model is trained on these only.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = messages.select("conv_id", "turn", F.col("role") == "assistant", head.alias("head"),
                            escape(F.col("text")).alias("body"))
    parts = parts.toDF("conv_id", "turn", "learn", "head", "body")
    size = F.length("head") + F.length("body") + len(END) + 1
    until = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("stop", F.sum(size).over(until) - len(END) - 1)
    span = F.struct((F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end"))
    turn = F.struct("turn", F.concat("head", "body", F.lit(END + "\n")).alias("text"),
                    F.when(F.col("learn"), span).alias("span"))
    return (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.text", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_back(rendered: DataFrame) -> DataFrame:
    """Messages and trained text of rendered conversations.

    Columns: conv_id, turns (role and text of each), loss_text, formatted.
    """
    blocks = F.filter(F.split("formatted", re.escape(START)), lambda b: b != "")
    turns = F.transform(blocks, lambda b: F.struct(
        restore(F.substring_index(b, "\n", 1)).alias("role"),
        restore(F.regexp_extract(b, f"(?s)^[^\\n]*\\n(.*){re.escape(END)}\\n$", 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: restore(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return rendered.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"), "formatted")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Sizes and digests of rendered conversations, read back from their text."""
    back = read_back(rendered)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
