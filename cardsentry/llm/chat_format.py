"""Chat conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: texts, and images, audio clips or documents attached to them. Texts
are written out; each attachment becomes a placeholder that names its kind and its place (turn and part,
from 1), and is listed with its reference and the tokens that it will take up once a model expands it.

The template marks turns as ``<|start|>role<|message|>content<|end|>``. Whatever looks like a control string
of this or other common templates inside a role or text gets a backslash after its first character, or one
more where it has some, so no text can end its turn, and reading back restores every text.

The formatted text is also given in segments, of which those with ``loss`` (the assistant's texts) are
to be learned. Turns are ordered by number, then by role and content where a number repeats; repeated rows
count. Null roles and texts are empty. A conversation becomes one row, so it must fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows the first character of control strings: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Kinds of parts.
KINDS = ("text", "image", "audio", "document")
#: Side of the square of pixels that is one image token, audio tokens a second, tokens a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """A turn's plain text as its only part."""
    absent = [F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *absent)).cast(f"array<{PART}>")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes up; unknown measures count as the smallest."""
    some = lambda c, unit: F.greatest(F.ceil(F.coalesce(part[c], F.lit(0)) / unit), F.lit(1))
    return (
        F.when(part["kind"] == "image", some("width", PATCH) * some("height", PATCH))
        .when(part["kind"] == "audio", F.greatest(F.ceil(F.coalesce(part["seconds"], F.lit(0)) * AUDIO_RATE), F.lit(1)))
        .otherwise(some("pages", 1) * PAGE_TOKENS)
        .cast("long")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, and either text or ``parts``, an array
    of ``PART``): ``formatted``, ``segments`` (text, loss) and ``attachments`` (kind, turn, part, ref, tokens).

    A part of no known kind counts as a document."""
    parts = F.col("parts") if "parts" in turns.columns else text_part(F.col("text"))
    known = lambda p: F.when(p["kind"].isin(*KINDS), p["kind"]).otherwise("document")
    content = F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p.withField("kind", known(p)))
    ordered = (
        turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )

    def joined(content: Column) -> Column:
        """The parts with their places, neighbouring texts as one, as together they could form a control string."""
        placed = F.transform(content, lambda p, k: F.struct(p["kind"].alias("kind"), F.coalesce(p["text"], F.lit("")).alias("text"), k.alias("place")))

        def add(done: Column, p: Column) -> Column:
            last = F.try_element_at(done, F.lit(-1))
            both = F.struct(last["kind"].alias("kind"), F.concat(last["text"], p["text"]).alias("text"), last["place"].alias("place"))
            texts = (last["kind"] == "text") & (p["kind"] == "text")
            return F.when(texts, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(p)))

        return F.aggregate(placed, F.array().cast("array<struct<kind: string, text: string, place: int>>"), add)

    def written(part: Column, turn: Column) -> Column:
        mark = F.concat(F.lit("<|"), part["kind"], F.lit(":"), turn + 1, F.lit("."), part["place"] + 1, F.lit("|>"))
        return F.when(part["kind"] == "text", escape(part["text"])).otherwise(mark)

    def segments(t: Column, i: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        by_assistant = t["role"] == "assistant"
        body = F.transform(joined(t["content"]), lambda p: segment(written(p, i), by_assistant & (p["kind"] == "text")))
        head = segment(F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)), F.lit(False))
        return F.concat(F.array(head), body, F.array(segment(F.lit(END), F.lit(False))))

    def attached(t: Column, i: Column) -> Column:
        listed = F.transform(
            t["content"],
            lambda p, k: F.struct(
                p["kind"].alias("kind"), (i + 1).alias("turn"), (k + 1).alias("part"), p["ref"].alias("ref"),
                expanded_tokens(p).alias("tokens"),
            ),
        )
        return F.filter(listed, lambda a: a["kind"] != "text")

    kind = "array<struct<kind: string, turn: int, part: int, ref: string, tokens: bigint>>"
    attachments = F.flatten(F.transform("turns", attached))
    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), attachments.cast(kind).alias("attachments")
    ).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text again, as an array of (role, text); placeholders stay in the texts."""
    turns = F.split(F.substring(formatted, len(START) + 1, 2**31 - 1), r"<\|start\|>")
    apart = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(1), F.length(t) - len(END)), r"<\|message\|>", 2))
    return F.transform(apart, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of what reading the formatted conversations back gives: all turns, and the text
    to be learned."""
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = format_chats(turns).select(
        "conv_id", lines.alias("lines"), F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
