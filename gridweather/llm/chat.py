"""Chat formatting from an event log.

A chat service logs what happened, not what was finally said: answers arrive
as streamed deltas, users edit their questions, answers are regenerated.
``final_messages`` folds such a log into the messages as they stood at the end,
and ``render`` turns each conversation into one training text with the byte
spans that carry loss.

Event columns: ``conv_id``, ``seq`` (order within the conversation),
``message`` (position of the message in the conversation), ``role``, ``kind``
and ``text``.  Kinds:

* ``delta`` appends ``text`` to the message (also any null or unknown kind);
* ``edit`` replaces what the message says so far by ``text``;
* ``regenerate`` throws away what the message says so far and starts with ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESETS = ("edit", "regenerate")
TRAINED_ROLE = "assistant"

# Texts cannot hold these characters after escaping, so no text can imitate a
# marker of this template or of others such as [INST] or </s>.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"))
ROLE_OPEN, ROLE_CLOSE, TURN_END = "<|", "|>", "<|end|>\n"


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``message``, ``role``, ``text``.

    Events are grouped by message, so the deltas of a very long conversation
    are folded by many tasks.  An event logged twice with equal content counts
    once.  Events of equal ``seq`` apply in the order of kind, text and role.
    Null texts and roles are empty.  The role is that of the first event.
    """
    log = F.array_sort(F.collect_set(F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("")).alias("role"))))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    # position (from 1) of the last event that discards what came before it
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i + 1).otherwise(1))
    return folded.withColumn("from", F.array_max(resets)).select(
        "conv_id", "message", F.col("log")[0]["role"].alias("role"),
        F.array_join(F.transform(F.slice("log", F.col("from"), F.size("log")),
                                 lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``formatted`` holds ``<|role|>text<|end|>`` and a newline for each message in
    order, with control characters of roles and texts escaped.  ``loss_spans``
    lists (start, length) in UTF-8 bytes of each assistant text in ``formatted``.
    """
    head = F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE))
    pieces = messages.select("conv_id", "message", "role", head.alias("head"),
                             escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("message")
    length = F.octet_length("head") + F.octet_length("body") + F.lit(len(TURN_END))
    placed = pieces.withColumn("start", F.sum(length).over(order) - length + F.octet_length("head"))
    turn = F.struct(
        "message", F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.struct(F.col("start").cast("int").alias("start"),
                 F.octet_length("body").alias("length")).alias("span"))
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]),
                    lambda t: t["span"]).alias("loss_spans"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold an event log and render every conversation; see the module docstring."""
    return render(final_messages(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations: ``turns`` (role, text) and ``loss_texts``, unescaped."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring(F.substring_index(p, ROLE_CLOSE, 1), len(ROLE_OPEN) + 1, 1 << 30))
        .alias("role"),
        unescape(F.substring_index(p, ROLE_CLOSE, -1)).alias("text")))
    raw = F.col("formatted").cast("binary")
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(raw, s["start"] + 1, s["length"]).cast("string")))
    return formatted.select("*", turns.alias("turns"), loss.alias("loss_texts"))


def digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what the rendered texts say, for audits and comparisons."""
    back = read_back(formatted)
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
