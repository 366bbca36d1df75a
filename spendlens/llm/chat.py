"""Formatting conversations for training, with typed parts and a loss mask.

A formatted turn is ``<|turn|>role<|text|>content<|end|>`` and a new line.  Inside
roles and contents the opening ``<|`` of any control string gets a backslash, so
``<|`` begins a control string of the template and nothing else, and the original
text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import computed_once

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Tokens that one attachment of each kind takes up in the model's input, by default.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}

PARTS_TYPE = "array<struct<kind:string,text:string,ref:string>>"


def escape(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|`` wherever only backslashes stand between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a turn that has text only."""
    part = F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref")
    )
    return F.array(part)


def _placeholder(kind: Column, number: Column) -> Column:
    # A kind is a plain name, so it can't hold a control string.
    kind = F.regexp_replace(kind, "[^A-Za-z0-9_-]", "_")
    return F.concat(F.lit("<|"), kind, F.lit(":"), number.cast("string"), F.lit("|>"))


def format_conversations(turns: DataFrame, attachment_tokens: dict[str, int] | None = None, loss_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (:data:`PARTS_TYPE`) in
    order.  Text parts are written out; a part of another kind becomes a
    placeholder numbered within its turn, such as ``<|image:1|>``; characters of its kind
    other than letters, digits, ``_`` and ``-`` are written as ``_``.

    Returns ``conv_id, formatted, n_turns``; ``loss_spans``, the start and length in
    characters of every content that the loss covers (those of ``loss_role``);
    ``attachments`` (turn, kind, ref) in the order of their placeholders; and
    ``attachment_tokens``, what the placeholders expand to.

    Turns are ordered by ``turn``, null first; turns with equal numbers by role and
    content, and repeated rows stay.  Null roles, parts and texts count as
    empty; kinds without a stated size take no tokens.  Rows without a ``conv_id`` are
    one conversation, and an empty table gives an empty result.  Each turn is formatted where
    it is read; only one conversation's finished turns come together in a row.
    """
    sizes = F.create_map(*[F.lit(x) for pair in (attachment_tokens or ATTACHMENT_TOKENS).items() for x in pair])
    parts = F.coalesce("parts", F.array().cast(PARTS_TYPE))
    attached = F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text")

    def flatten(part: Column, place: Column) -> Column:
        number = F.size(F.filter(F.slice(parts, 1, place + 1), lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"))
        is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
        return F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(_placeholder(part["kind"], number))

    content = F.array_join(F.transform(parts, flatten), "")
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    written = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            content.alias("content"),
            head.alias("head"),
            F.transform(attached, lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"))).alias("attached"),
        ).alias("t"),
    )
    grouped = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    tail = END + "\n"
    # Lengths of turns, then where each content begins, in one pass.
    measured = grouped.withColumn(
        "spans",
        F.aggregate(
            F.transform("t", lambda t: F.struct(t["role"].alias("role"), F.length(t["head"]).alias("head"), F.length(t["content"]).alias("length"))),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
            lambda s, t: F.struct(
                (s["at"] + t["head"] + t["length"] + len(tail)).alias("at"),
                F.when(
                    t["role"] == loss_role,
                    F.concat(s["spans"], F.array(F.struct((s["at"] + t["head"]).alias("start"), t["length"].alias("length")))),
                )
                .otherwise(s["spans"])
                .alias("spans"),
            ),
        )["spans"],
    )
    attachments = F.flatten(F.transform("t", lambda t: t["attached"]))
    return measured.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["content"], F.lit(tail))), "").alias("formatted"),
        F.size("t").cast("long").alias("n_turns"),
        F.col("spans").alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(sizes[a["kind"]], F.lit(0))).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``.

    Placeholders stay in the text as they are.
    """
    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", -1)
        return F.struct(
            unescape(halves[0]).alias("role"), unescape(F.substring_index(halves[1], END, 1)).alias("text")
        )

    # What stands before the first turn is empty.
    return F.transform(F.slice(F.split(formatted, r"<\|turn\|>", -1), F.lit(2), F.lit(2**30)), turn)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The original texts that the loss covers, in order."""
    # In UTF-32 every character has four bytes, so each span is found without counting from the start.
    def texts(wide: Column) -> Column:
        return F.transform(
            spans, lambda s: unescape(F.decode(F.substring(wide, s["start"] * 4 + 1, s["length"] * 4), "UTF-32"))
        )

    return computed_once(F.encode(formatted, "UTF-32"), texts)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats text conversations and reads them back.

    Returns per conversation ``n_turns``, a digest of all roles and texts, the
    length and digest of the text under the loss mask, and the length of the
    formatted text.
    """
    out = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digests = out.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
