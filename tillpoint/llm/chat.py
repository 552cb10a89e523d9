r"""Format conversations for chat training, with a loss mask and attachments.

A turn reads ``<|start|>role<|message|>content<|end|>``. Inside roles and
texts every ``\`` and ``|`` gets a ``\`` in front, so no text can form a
control mark and every text can be read back unchanged. A turn's content is a
list of typed parts: texts are written out, images, audio and documents leave
a placeholder such as ``<|image|>`` in their place and are listed beside it
with their reference and the number of tokens they expand to.

Everything runs in DataFrame functions. Turns are ordered by number, then by
role and content where a number repeats; a null number comes first. Null
roles and texts count as empty. A part of another kind becomes
``<|attachment|>`` and takes one token a unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment expands to: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
NO_ATTACHMENTS = "array<struct<kind:string,uri:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("bigint").alias("units")))


def _flattened(parts: Column) -> Column:
    def visit(part):
        known = F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("attachment")
        return F.when(part["kind"] == "text", escape(part["text"])).otherwise(F.concat(F.lit("<|"), known, F.lit("|>")))

    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def _attachments(parts: Column) -> Column:
    def visit(part):
        rate = F.lit(1)
        for kind, tokens in TOKENS_PER_UNIT.items():
            rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
        return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"),
                        (F.coalesce(part["units"], F.lit(1)) * rate).cast("bigint").alias("tokens"))

    return F.coalesce(F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), visit),
                      F.array().cast(NO_ATTACHMENTS))


def format_conversations(turns: DataFrame, parts: str = "parts") -> DataFrame:
    """One row per conv_id: n_turns, segments, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and a list of parts (kind, text, uri,
    units). Joined, the texts of ``segments`` are the formatted conversation;
    ``loss`` marks the segments to train on, the contents of assistant turns.
    ``attachments`` follow the order of their placeholders. A conversation is
    one training record, so its turns meet in one row.
    """
    rows = turns.select(
        "conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), _flattened(F.col(parts)).alias("content"),
                            _attachments(F.col(parts)).alias("attachments")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(row):
        head = F.concat(F.lit("<|start|>"), escape(row["role"]), F.lit("<|message|>"))
        return F.array(segment(head, F.lit(False)), segment(row["content"], row["role"] == "assistant"),
                       segment(F.lit("<|end|>"), F.lit(False)))

    attachments = F.flatten(F.transform("rows", lambda r: r["attachments"]))
    return whole.select(
        "conv_id", F.size("rows").cast("bigint").alias("n_turns"), F.flatten(F.transform("rows", written)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Role and text of every turn of a formatted conversation; placeholders are left out."""
    def after_mark(piece, i):
        return F.when(i == 0, piece).otherwise(F.substring(piece, F.locate("|>", piece) + 2, F.length(piece)))

    def turn(piece):
        head_and_content = F.split(piece, r"<\|message\|>", 2)
        role = F.replace(head_and_content[0], F.lit("<|start|>"), F.lit(""))
        content = F.array_join(F.transform(F.split(head_and_content[1], r"<\|"), after_mark), "")
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    pieces = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text-only conversations (conv_id, turn, role, text) and digest what is read back from the result."""
    whole = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = whole.select("conv_id", "segments", formatted(F.col("segments")).alias("formatted")).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        unescape(formatted(F.filter("segments", lambda s: s["loss"]))).alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
