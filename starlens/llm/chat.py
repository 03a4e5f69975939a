"""Conversations from their event logs, formatted as training text with a loss mask.

A log holds what happened to each message: ``start`` names its role, ``delta`` appends
streamed text, ``edit`` replaces the text, and ``regenerate`` discards it for a new answer.
The last edit or regeneration of a message decides where its final text begins. Everything
is built from Spark SQL functions.

The template writes a turn as ``<turn role>text</turn>`` and a line end. Texts and roles
have ``&``, ``<`` and ``>`` written as in HTML, so no text can imitate a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id, message, seq, kind, role, text`` into one row per message: ``conv_id, message, role, text``.

    Null texts add nothing; a message without a role has an empty one. Events of equal
    ``seq`` apply in the order of kind (delta, edit, regenerate), then text, so that what
    replaces a text also replaces what was streamed at the same moment. Events without
    ``seq`` come first. An event that the log holds twice applies once. Messages come from
    their events however the log is split over files.
    """
    moment = F.struct("seq", "kind")
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), moment)).over(Window.partitionBy("conv_id", "message"))
    live = events.withColumn("live", F.col("kind").isin("delta", "edit") & F.coalesce(moment >= restart, F.lit(True)))
    pieces = F.sort_array(F.collect_set(F.when(F.col("live"), F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))))
    rows = live.groupBy("conv_id", "message").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "start", F.col("role"))), F.lit("")).alias("role"), pieces.alias("pieces"))
    # Edits among the pieces are of one moment and come first; the last of them stands.
    edits = F.size(F.filter("pieces", lambda p: p["kind"] == "edit"))
    standing = F.slice("pieces", F.greatest(edits, F.lit(1)), F.greatest(F.size("pieces"), F.lit(1)))
    return rows.select("conv_id", "message", "role", F.array_join(F.transform(standing, lambda p: p["text"]), "").alias("text"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted`` and ``loss``, the parts to learn from.

    ``loss`` lists ``start`` and ``length`` in code points of each text of the role
    ``learn_from`` within ``formatted``. Messages follow in the order of ``message``.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    rows = messages.select("conv_id", "message", "role", F.concat(F.lit("<turn "), role, F.lit(">")).alias("head"), text.alias("body"))
    length = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    rows = rows.withColumn("span", F.when(F.col("role") == learn_from, F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))))
    turns = F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("part"))))
    return rows.groupBy("conv_id").agg(F.array_join(F.transform(turns, lambda t: t["part"]), "").alias("formatted"),
                                       F.sort_array(F.collect_list("span")).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``role, text`` with marks removed and texts unescaped."""
    parts = F.filter(F.split(formatted, END, -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(p.substr(F.lit(7), F.instr(p, ">") - 7)).alias("role"), unescape(p.substr(F.instr(p, ">") + 1, F.length(p))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
