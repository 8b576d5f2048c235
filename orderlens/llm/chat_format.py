"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, image, audio or document.  Flattening
visits the parts in order and turns each attachment into a numbered placeholder,
recording what it refers to and how many tokens it will expand to.  Turns become
one training text:

    <turn ROLE>TEXT</turn>

Inside roles and texts the characters that could form a marker are written as
two-character escapes (a backslash as ``\\s``, ``<`` as ``\\l``, ``>`` as
``\\g``), so no text can open or close a turn and the original is recoverable.
The output keeps the text in segments, each flagged as counting towards the
training loss or not; only the assistant's own words count.

Everything here is Spark SQL expressions; no Python runs on the executors.

Defined cases: a missing role or text counts as empty; a repeated turn is kept;
turns with equal numbers are ordered by role, then text; turns without a number
come first; rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, OPENED, CLOSE = "<turn ", ">", "</turn>"
PART_FIELDS = {"kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int",
               "seconds": "double", "pages": "int"}
PART_TYPE = f"struct<{','.join(f'{name}:{kind}' for name, kind in PART_FIELDS.items())}>"


def escaped(text: Column) -> Column:
    for plain, written in (("\\", "\\s"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for written, plain in (("\\g", ">"), ("\\l", "<"), ("\\s", "\\")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def expanded_tokens(part: Column) -> Column:
    """Tokens an attachment stands for: image patches of 28 pixels, 25 a second of audio, 600 a page."""
    patches = lambda pixels: F.ceil(F.coalesce(pixels, F.lit(0)) / 28)
    return (
        F.when(part.kind == "image", patches(part.width) * patches(part.height))
        .when(part.kind == "audio", F.ceil(F.coalesce(part.seconds, F.lit(0.0)) * 25))
        .when(part.kind == "document", F.coalesce(part.pages, F.lit(0)) * 600)
        .otherwise(0)
        .cast("long")
    )


def flatten_parts(parts: Column) -> Column:
    """Content parts as ``struct<pieces, attachments>``.

    ``pieces`` are the texts and placeholders in order.  A placeholder such as
    ``[image 2]`` carries the part's position, which ``attachments`` repeats
    with the reference and the expanded token count.  Missing parts are left
    out; a text part without text is empty.
    """
    numbered = F.filter(
        F.transform(parts, lambda p, i: F.struct((i + 1).alias("position"), p.alias("part"))),
        lambda x: x.part.isNotNull(),
    )
    placeholder = lambda x: F.concat(F.lit("["), F.coalesce(x.part.kind, F.lit("attachment")), F.lit(" "), x.position, F.lit("]"))
    pieces = F.transform(
        numbered, lambda x: F.when(x.part.kind == "text", F.coalesce(x.part.text, F.lit(""))).otherwise(placeholder(x))
    )
    attachments = F.transform(
        F.filter(numbered, lambda x: ~F.coalesce(x.part.kind == "text", F.lit(False))),
        lambda x: F.struct(
            x.position.alias("position"),
            x.part.kind.alias("kind"),
            x.part.ref.alias("ref"),
            expanded_tokens(x.part).alias("tokens"),
        ),
    )
    return F.struct(pieces.alias("pieces"), attachments.alias("attachments"))


def text_part(text: Column) -> Column:
    """Plain text as a content list of one part."""
    given = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[given.get(n, F.lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items()]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts``.

    Returns ``conv_id``, ``segments`` (text and whether it counts towards the
    loss), ``formatted`` (all segments joined) and ``attachments``.
    """
    flat = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            flatten_parts(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))).alias("content"),
        ).alias("said"),
    )
    whole = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "said",
            lambda s: F.array(
                segment(F.concat(F.lit(OPEN), escaped(s.role), F.lit(OPENED)), F.lit(False)),
                segment(escaped(F.array_join(s.content.pieces, "")), s.role == "assistant"),
                segment(F.lit(CLOSE), F.lit(False)),
            ),
        )
    )
    return whole.select(
        "conv_id",
        segments.alias("segments"),
        F.flatten(F.transform("said", lambda s: s.content.attachments)).alias("attachments"),
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role, text>>``."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    body = lambda p: F.substring_index(p, OPENED, -1)
    role = lambda p: F.substring_index(F.substring_index(p, OPENED, 1), OPEN, -1)
    return F.transform(pieces, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(body(p)).alias("text")))


def loss_text(segments: Column) -> Column:
    """What the loss mask covers, with escapes undone and nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums up what they hold, one row each."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    written = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
