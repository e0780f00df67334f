"""Rebuilding conversations from their event logs and rendering them as training text.

An event has a ``conv_id``, the ``turn`` of the conversation that it is about, its place ``seq`` in
the log, a ``kind``, a ``role`` and a ``text``. In order of ``seq``:

==============  ==========================================================
``message``     opens a message of that role, with its first text
``delta``       appends its text to the turn's latest message
``edit``        replaces that message's text
``regenerate``  discards that message's text; its own starts the new answer
==============  ==========================================================

A message is rendered as ``<|start|>role<|message|>text<|end|>`` and a line break. Only built-in
functions are used.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import col, let

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
START = "<|start|>"
BODY = "<|message|>"
END = "<|end|>\n"

# What tokenizers take as control tokens: this template's, and those of other common ones.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)
_RENDERED_MESSAGE = f"(?s){re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}"


def escape(text: Column) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id``, ``turn``, ``role``, ``text``) as a log of one message each.

    Rows that share a turn all stay, ordered by role and then text, with null as empty.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    seq = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy(role, text))
    return turns.select(
        "conv_id",
        "turn",
        seq.alias("seq"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def format_conversations(
    events: DataFrame, loss_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Fold a log into its final messages, and render those in order of ``turn``.

    A conversation of any length is returned in parts of ``turns_per_part`` turns, so that no task
    or row has to hold it whole. A row has ``conv_id``, ``part``, ``n_turns``, the rendered ``text``
    and its ``loss_spans``: where the texts of ``loss_role`` stand, in code points from 0 with the
    end excluded. Parts join up in ascending order.

    An event that is delivered twice counts once. Events with the same ``seq`` apply in the order
    message, regenerate, edit, delta, and then by text; a null ``seq`` comes first. Events of a null
    or unknown kind are ignored. A turn whose opening event is lost still gives a message. Null
    texts and roles are empty, null turns come last, and null ids are one conversation.
    """
    part = F.coalesce(F.floor(col("turn") / turns_per_part), F.lit(2**63 - 1))
    text = F.coalesce("text", F.lit(""))
    log = (
        events.filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE))
        .select(
            "conv_id",
            part.alias("part"),
            "turn",
            "seq",
            "kind",
            "role",
            text.alias("text"),
        )
        .repartition("conv_id", "part")
        .distinct()
    )
    return _render_conversations(_merge_message_events(log), loss_role)


def _merge_message_events(log: DataFrame) -> DataFrame:
    """One row per message: its last replacement, followed by the deltas after that."""
    turn = ["conv_id", "part", "turn"]
    in_order = Window.partitionBy(*turn).orderBy(
        "seq", col("kind").desc(), "text", "role"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = log.withColumns(
        {
            "step": F.row_number().over(in_order),
            "message": F.count_if(col("kind") == MESSAGE).over(so_far),
            "draft": F.count_if(col("kind") != DELTA).over(so_far),
        }
    )
    final_draft = F.max("draft").over(Window.partitionBy(*turn, "message"))
    fragment = F.when(col("draft") == final_draft, F.struct("step", "text"))
    first_role = F.min_by("role", F.when(col("role").isNotNull(), col("step")))
    return (
        numbered.withColumn("fragment", fragment)
        .groupBy(*turn, "message")
        .agg(
            F.coalesce(first_role, F.lit("")).alias("role"),
            F.array_join(F.sort_array(F.collect_list("fragment"))["text"], "").alias(
                "text"
            ),
        )
    )


def _render_conversations(messages: DataFrame, loss_role: str) -> DataFrame:
    header = F.concat(F.lit(START), escape(col("role")), F.lit(BODY))
    escaped = messages.withColumn("text", escape(col("text")))
    rendered = escaped.withColumn("rendered", F.concat(header, "text", F.lit(END)))
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "message")
    text_end = (F.sum(F.length("rendered")).over(in_order) - len(END)).cast("int")
    span = F.struct((col("end") - F.length("text")).alias("start"), "end")
    masked = F.when(col("role") == loss_role, span)
    pieces = F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"]
    return (
        rendered.withColumn("end", text_end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(pieces, "").alias("text"),
            F.sort_array(F.collect_list(masked)).alias("loss_spans"),
        )
    )


def parse_messages(text: Column) -> Column:
    """The (``role``, ``text``) of each message of a rendered text, as they were before escaping."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_RENDERED_MESSAGE), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, body: F.struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Everything under the loss mask of a rendered text, unescaped and with nothing between."""

    def masked(whole: Column) -> Column:
        return F.transform(
            spans,
            lambda span: whole.substr(span["start"] + 1, span["end"] - span["start"]),
        )

    return unescape(F.array_join(let(text, masked), ""))


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered parts back into one row per conversation, to check them against their source.

    ``turns_sha256`` digests each turn's role and text, each followed by a line break.
    ``loss_chars`` and ``loss_sha256`` describe the ``loss_text``. SHA-256 cannot be computed in
    pieces, so unlike the formatting, this check needs each conversation to fit into one value.
    """
    messages = parse_messages(col("text"))
    lines = F.transform(
        "messages",
        lambda one: F.concat(one["role"], F.lit("\n"), one["text"], F.lit("\n")),
    )
    read_back = F.struct(
        "part",
        F.array_join(lines, "").alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    turns, loss = (F.array_join(col("parts")[name], "") for name in ("turns", "loss"))
    return (
        formatted.withColumn("messages", messages)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("messages")).alias("n_turns"),
            F.sort_array(F.collect_list(read_back)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length(loss).cast("bigint").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
