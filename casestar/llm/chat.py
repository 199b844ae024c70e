"""Chat logs: fold logged events into final messages and render them for training.

An event either adds a message, appends a streamed delta to it, edits it or regenerates
it.  Messages are rendered with turn marks; marks that occur inside a text are escaped,
and the escapes can be undone.  A mask tells which characters a model learns from.
Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.llm.arrays import offsets

START, ROLE_END, END = "### ", ": ", " </turn>\n"
# What escapes each control string.  Every backslash of a text is escaped first, so a
# backslash followed by one of the other letters can only be an escape.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (": ", "\\c"), ("</turn>", "\\t"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for raw, escaped in ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for raw, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """One row (conv_id, turn, number, role, text) per message that ``events`` lead to.

    ``events`` has conv_id, seq, turn, op, role and text.  In the order of ``seq``, op
    ``message`` begins a message at its turn, ``delta`` appends to it, ``edit`` replaces its
    text, and ``regenerate`` drops its text for what follows.  A null text is empty, and
    so is the role of a message none of whose events has one; a null turn sorts first.  Several messages
    at one turn all stay, as ``number`` 1, 2 and so on, ordered by role and text where ``seq``
    doesn't tell.  A delta without a message begins one.
    """
    logged = events.select(
        F.col("conv_id"), F.col("turn"), F.col("seq"), F.col("op"),
        F.col("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    numbered = logged.withColumn("number", F.greatest(F.lit(1), F.sum(F.when(F.col("op") == "message", 1).otherwise(0)).over(in_turn)))
    folded = numbered.groupBy("conv_id", "turn", "number").agg(
        F.sort_array(F.collect_list(F.struct("seq", (F.col("op") == "delta").alias("is_delta"), "text", "op", "role"))).alias("log")
    )
    reset = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["op"] != "delta", i))), F.lit(0))
    return folded.select(
        "conv_id",
        "turn",
        "number",
        F.coalesce(F.get(F.filter("log.role", lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.slice("log.text", reset + 1, F.size("log")), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: its ``formatted`` text and the ``loss_mask`` of its turns.

    The mask has one entry per turn, a struct (start, end) in code points of ``formatted``
    around the text of a turn that a model learns from, else null.
    """
    turn = F.concat(F.lit(START), escape(F.col("role")), F.lit(ROLE_END), escape(F.col("text")), F.lit(END))
    turns = messages.select(
        "conv_id",
        F.struct("turn", "number", turn.alias("rendered"), (F.col("role") == LEARNED_ROLE).alias("learned")).alias("turn"),
    )
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.withColumn("lengths", F.transform("turns", lambda t: F.length(t["rendered"]).cast("long")))
    rows = rows.withColumn("starts", offsets(F.col("lengths")))
    head = len(START) + len(LEARNED_ROLE) + len(ROLE_END)
    mask = F.transform(
        "turns",
        lambda t, i: F.when(
            t["learned"],
            F.struct(
                (F.get("starts", i) + head).alias("start"), (F.get("starts", i) + F.get("lengths", i) - len(END)).alias("end")
            ),
        ),
    )
    return rows.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), mask.alias("loss_mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """One row per conversation: its ``turns`` (role, text) and the ``learned`` texts under the mask, unescaped."""
    rows = rendered.withColumn("parts", F.split("formatted", END, -1))
    rows = rows.withColumn("parts", F.slice("parts", F.lit(1), F.size("parts") - 1))
    rows = rows.withColumn("lengths", F.transform("parts", lambda p: F.length(p).cast("long") + len(END)))
    rows = rows.withColumn("starts", offsets(F.col("lengths")))

    def parsed(part: Column) -> Column:
        role = F.substring_index(part, ROLE_END, 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(part, F.length(role) + len(ROLE_END) + 1)).alias("text"),
        )

    masked = F.transform(
        "parts",
        lambda part, i: F.when(
            F.get("loss_mask", i).isNotNull(),
            unescape(
                F.substr(
                    part,
                    (F.get("loss_mask", i)["start"] - F.get("starts", i) + 1).cast("int"),
                    (F.get("loss_mask", i)["end"] - F.get("loss_mask", i)["start"]).cast("int"),
                )
            ),
        ),
    )
    return rows.select(
        "conv_id", "formatted", F.transform("parts", parsed).alias("turns"), F.filter(masked, lambda t: t.isNotNull()).alias("learned")
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and digest what is read back from the output."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("op"), "role", "text")
    rows = read_back(render(final_messages(events)))
    loss = F.array_join("learned", "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
