"""Formatting conversations as training text, with typed content parts.

Every turn is written between control strings.  Texts are escaped, so that no text can
end its turn or start another, and can be read back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

TURN, CONTENT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Placeholders of attachments by their kind, and stand-ins for them that no escaped text contains.
PLACEHOLDERS = {"image": ("<|image|>", "\x01\x03"), "audio": ("<|audio|>", "\x01\x04"), "document": ("<|document|>", "\x01\x05")}

#: The fields of a content part.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


def escaped(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so the text has no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _attachment_tokens(part: Column, patch: int, tokens_per_second: float, tokens_per_page: int) -> Column:
    """How many tokens a placeholder stands for."""
    patches = F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)
    return F.coalesce(F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", F.ceil(part["seconds"] * tokens_per_second))
                      .otherwise(part["pages"].cast("long") * tokens_per_page), F.lit(0).cast("long"))


def _flattened(parts: Column) -> Column:
    """The content of a turn: its texts, escaped as a whole, with placeholders in their places.

    Escaping must see neighbouring texts together, since a control string can be spread over two.
    """
    def visit(part: Column) -> Column:
        text = F.replace(F.coalesce(part["text"], F.lit("")), F.lit("\x01"), F.lit("\x01\x02"))
        return reduce(lambda so_far, kind: F.when(part["kind"] == kind, PLACEHOLDERS[kind][1]).otherwise(so_far), PLACEHOLDERS, text)

    joined = escaped(F.array_join(F.transform(parts, visit), ""))
    for placeholder, stand_in in [*PLACEHOLDERS.values(), ("\x01", "\x01\x02")]:
        joined = F.replace(joined, F.lit(stand_in), F.lit(placeholder))
    return F.coalesce(joined, F.lit(""))


def format_conversations(turns: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         parts_column: str = "parts", learn_roles: tuple[str, ...] = ("assistant",), patch: int = 28,
                         tokens_per_second: float = 25.0, tokens_per_page: int = 1024) -> DataFrame:
    """One row per conversation: ``segments``, ``attachments`` and ``attachment_tokens``, beside its id.

    ``parts_column`` is an array of content parts (see ``PART``).  Their texts and placeholders follow each
    other as given.  The texts of ``segments`` joined are the formatted conversation;
    ``learn`` marks those that count for the loss, the contents of ``learn_roles``.
    ``attachments`` lists the placeholders in order: turn, kind, reference and the tokens that each expands to.

    Turns are sorted by number, equal ones by role and content, and repeated rows stay.  Null roles, texts and parts are empty; parts of
    another kind count as text.  Turns without a conversation id form one conversation.
    """
    parts = F.coalesce(F.col(parts_column), F.array().cast(f"array<{PART}>"))
    role = F.coalesce(role_column, F.lit(""))
    attachments = F.transform(F.filter(parts, lambda p: p["kind"].isin(*PLACEHOLDERS)), lambda p: F.struct(
        F.col(turn_column).alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
        _attachment_tokens(p, patch, tokens_per_second, tokens_per_page).alias("tokens")))
    rows = turns.select(F.col(id_column).alias("id"), F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"), _flattened(parts).alias("content"), attachments.alias("attachments")).alias("row"))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    segments = F.flatten(F.transform("rows", lambda r: F.array(
        segment(F.concat(F.lit(TURN), escaped(r["role"]), F.lit(CONTENT)), F.lit(False)),
        segment(r["content"], r["role"].isin(*learn_roles)), segment(F.lit(END), F.lit(False)))))
    return rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        F.col("id").alias(id_column), segments.alias("segments"), F.flatten("rows.attachments").alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, with attachments as placeholders."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), lambda piece: F.struct(
        unescaped(F.substring_index(piece, CONTENT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(piece, CONTENT, -1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Checksums of what can be read back from formatted conversations, to compare them with their sources."""
    read = conversations.withColumn("formatted", formatted_text()).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"])), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def format_text_turns(turns: DataFrame) -> DataFrame:
    """Format conversations whose turns have one ``text`` each, and give their checksums."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))))
    return conversation_digests(format_conversations(turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))))
