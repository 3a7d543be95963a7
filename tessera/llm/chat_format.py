"""Chats with text, images, audio and documents as one training string with a loss mask.

A turn becomes ``<turn ROLE>content</turn>`` and a line feed. Attachments are replaced by
placeholders such as ``<image>``; the n-th placeholder of a chat belongs to the n-th entry
of its attachments. Where a text holds one of these markers itself, a backslash after the
``<`` takes away its meaning, and one more is added where there are backslashes already,
so the original text can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,"
        "pages:int>")
PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024
_MARKERS = r"(\\*/?(?:turn|image|audio|document))"
_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKERS, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKERS, "<$1")


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    names = [f.split(":")[0] for f in PART[7:-1].split(",")]
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*(values.get(n, F.lit(None)).alias(n) for n in names)).cast(PART))


def _content(parts: Column) -> Column:
    """What stands for the parts of a turn: escaped texts, and placeholders of the attachments.

    Neighbouring texts are joined before they are escaped, or two harmless ones could form a marker.
    """
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))
    visit = lambda s, part: F.when(
        part["type"].isin("image", "audio", "document"),
        state(F.concat(s["done"], escape(s["text"]), F.lit("<"), part["type"], F.lit(">")), F.lit(""))).otherwise(
        state(s["done"], F.concat(s["text"], F.coalesce(part["text"], F.lit("")))))
    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda s: F.concat(s["done"], escape(s["text"])))


def _expanded(part: Column) -> Column:
    """Tokens that a placeholder grows to in the model; unknown sizes count as the least."""
    patches = lambda side: F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / PATCH)
    return (F.when(part["type"] == "image", patches("width") * patches("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE)).cast("long")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss_spans``, ``attachments``, ``expanded_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of typed parts. Turns
    go in order of ``turn``; ties by role and then content, and null numbers first. Null roles,
    lists and texts count as empty, repeated rows are repeated turns, and rows with a null
    ``conv_id`` form one chat. Parts of unknown type count as text. ``loss_spans`` marks
    what the assistant says, as turn number from 0, first character within the turn's
    string from 1, and length in characters. Other columns of ``turns`` are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    content = _content(parts)
    files = F.transform(F.filter(parts, lambda p: p["type"].isin("image", "audio", "document")),
                        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                           _expanded(p).alias("tokens")))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), head.alias("head"), content.alias("content"),
        files.alias("files")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    spans = F.filter(F.transform("t", lambda t, i: F.struct(
        i.alias("turn"), (F.length(t["head"]) + 1).alias("start"), F.length(t["content"]).alias("length"),
        (t["role"] == "assistant").alias("said"))), lambda s: s["said"])
    attachments = F.flatten(F.col("t.files"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["content"], F.lit(_END))), "").alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["turn"], s["start"], s["length"])).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted string, with placeholders as they stand."""
    pieces = F.split(formatted, _END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(F.substr(p, F.lit(7), F.instr(p, ">") - 7)).alias("role"),
        unescape(F.substr(p, F.instr(p, ">") + 1)).alias("text")))


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(F.array(F.split(formatted, _END)), lambda pieces: F.transform(
        spans, lambda s: unescape(F.substr(F.get(pieces, s["turn"]), s["start"], s["length"]))))[0]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns and digest what can be read back from the result.

    ``turns`` has ``conv_id, turn, role, text``. Returns, per chat, the number of turns, the
    SHA-256 of role and text of every turn, each followed by a line feed, the length and
    SHA-256 of all text under the loss mask, and the length of the formatted string.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
