"""Chat transcripts as training text, with a loss mask and references to attachments.

A message holds typed parts: text, or an image, audio or document that is attached.
Parts are laid out in order; an attachment leaves a placeholder in the text, and is
recorded with its reference and the number of tokens that its placeholder expands to.

Messages are marked by ``<|im_start|>`` and ``<|im_end|>``.  A text that itself contains
``<|`` gets a backslash in between, and one more if there were backslashes already, so
no text can forge a mark, and :func:`read_messages` gives back exactly what went in.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens for each unit of an attachment: an image tile, a second of audio, a page.
TOKENS = {"image": 256, "audio": 25, "document": 900}
#: Type of a message's parts; ``units`` is the size of an attachment, one if NULL.
PARTS = "array<struct<kind: string, text: string, ref: string, units: int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """A role on one line: % and line breaks by their codes, then as any text."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_messages(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, parts) for rows (conv_id, turn, role, text): one text part each."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
    return rows.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_chats(messages: DataFrame) -> DataFrame:
    """A row for each conversation of ``messages`` (conv_id, turn, role, parts; see ``PARTS``).

    Columns: conv_id; n_turns; text; loss, the spans (start, length) of the assistant's
    contents in text, in characters from 0; attachments (turn, kind, ref, tokens) in the order
    of their placeholders; and n_attached, the tokens of all of them.

    Messages go by turn, a NULL one first; those that share a turn, by role and
    content, and repeated rows are messages each.  A NULL role, text or list of parts is
    empty.  Parts of one message are separated by line breaks.  A part of unknown
    kind counts as text.  Rows without conv_id are one conversation.
    """
    attached = lambda p: F.coalesce(p["kind"].isin(*TOKENS), F.lit(False))
    render = lambda p: F.when(attached(p), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise(escaped(F.coalesce(p["text"], F.lit(""))))
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS.items() for x in pair))
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(parts, render), "\n").alias("content"),
        F.transform(F.filter(parts, attached), lambda p: F.struct(F.col("turn").cast("long").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), (F.coalesce(p["units"], F.lit(1)) * per_unit[p["kind"]]).cast("long").alias("tokens"))).alias("attached"))
    head = F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit("\n"))
    rows = rows.withColumn("head", F.length(head)).withColumn("piece", F.concat(head, "content", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "head", "role", "piece", "attached"))).alias("m"))
    span = lambda m: F.struct((m["at"] + m["head"]).alias("start"), (F.length(m["piece"]) - m["head"] - len(END)).alias("length"))
    attachments = F.flatten(F.transform("m", lambda m: m["attached"]))
    return whole.select(
        "conv_id", F.size("m").cast("long").alias("n_turns"), F.array_join(F.transform("m", lambda m: m["piece"]), "").alias("text"),
        F.transform(F.filter("m", lambda m: m["role"] == "assistant"), span).alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("n_attached"))


def read_messages(text: Column) -> Column:
    """The messages (role, content) of a formatted conversation, texts as they were; placeholders stay."""
    def message(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        content = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(_read_role(role).alias("role"), unescaped(content).alias("content"))

    return F.transform(F.filter(F.split(text, r"<\|im_start\|>"), lambda piece: piece != ""), message)


def read_loss_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask of a formatted conversation, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What :func:`format_chats` made of each conversation, read back from its text as counts and SHA-256 digests."""
    read = chats.select("conv_id", F.length("text").cast("long").alias("formatted_chars"), read_messages(F.col("text")).alias("messages"), read_loss_text(F.col("text"), F.col("loss")).alias("learned"))
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["content"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
