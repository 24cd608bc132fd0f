"""Chat formatting: turns of typed content parts to one training text per conversation.

Each turn holds parts of type text, image, audio or document. They are flattened in
order: text is escaped and kept, and any other part becomes a placeholder that is
counted as the tokens it will expand to, with its reference recorded. Turns are
wrapped in control strings, and the assistant's turns are marked for the loss.

Escaping puts a backslash after every ``<``, ``[`` and backslash of a text, so no
control string can stand inside a text, and ``unescape`` gives the text back.

Turns are put in order of turn, then role, then content; repeated turns all stay. A
NULL text, reference or size counts as empty or 0, a NULL role as empty, an unknown
part type as a document, and a turn without parts has an empty text. Everything is
built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<type: string, text: string, ref: string, size: long>>"

# Placeholder names and how many tokens an attachment takes: a fixed number, and one for every so many units of
# its size (pixels, milliseconds, bytes).
ATTACHMENTS = {"image": (2, 784), "audio": (2, 40), "document": (2, 4)}

OPEN, ROLE_END, CLOSE = "<turn>", "</role>", "</turn>"


def escape(text: Column) -> Column:
    """A text in which no control string can stand."""
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def _attachment_tokens(part: Column) -> Column:
    size = F.greatest(F.coalesce(part["size"], F.lit(0)), F.lit(0))
    cost = {name: F.lit(fixed) + F.ceil(size / unit) for name, (fixed, unit) in ATTACHMENTS.items()}
    return (
        F.when(part["type"] == "text", F.lit(0))
        .when(part["type"] == "image", cost["image"])
        .when(part["type"] == "audio", cost["audio"])
        .otherwise(cost["document"])
        .cast("long")
    )


def flatten_parts(parts: Column) -> Column:
    """The turn's text with a placeholder such as ``[image]`` for every attachment, in order."""

    def visit(part: Column) -> Column:
        name = F.when(part["type"].isin("image", "audio"), part["type"]).otherwise("document")
        return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("["), name, F.lit("]"))
        )

    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, ``attachments`` (references in order, an
    empty one for a missing reference) and ``attachment_tokens``. Further
    columns of ``turns`` are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(PART_TYPE), F.array().cast(PART_TYPE))
    attached = F.filter(parts, lambda part: ~part["type"].eqNullSafe("text"))
    role = escape(F.coalesce("role", F.lit("")))
    flat = turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(OPEN), role, F.lit(ROLE_END), flatten_parts(parts), F.lit(CLOSE)).alias("formatted"),
        F.transform(attached, lambda part: F.coalesce(part["ref"], F.lit(""))).alias("refs"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, part: total + _attachment_tokens(part)).alias("tokens"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "formatted", "refs", "tokens")))
    return flat.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.array_join(F.col("turns.formatted"), "").alias("formatted"),
        F.flatten("turns.refs").alias("attachments"),
        F.aggregate("turns.tokens", F.lit(0).cast("long"), lambda total, tokens: total + tokens).alias("attachment_tokens"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, an array of role, text and in_loss read back from the formatted text.

    Placeholders stay in the text; the assistant's turns are in the loss.
    """
    split = F.split("formatted", OPEN)
    pieces = F.slice(split, 2, F.size(split) - 1)  # nothing stands before the first turn

    def read(piece: Column) -> Column:
        role = unescape(F.substring_index(piece, ROLE_END, 1))
        body = F.substring_index(F.substring_index(piece, ROLE_END, -1), CLOSE, 1)
        return F.struct(role.alias("role"), unescape(body).alias("text"), (role == "assistant").alias("in_loss"))

    return formatted.withColumn("turns", F.transform(pieces, read))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns of one text part each."""
    part = F.struct(
        F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size")
    )
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text."""
    read = read_chats(format_chats(text_turns(conversations)))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda turn: turn["in_loss"]), lambda turn: turn["text"]), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
