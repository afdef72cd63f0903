"""Apply a chat template to turns made of typed content parts, using only built-in Spark SQL functions.

A turn is rendered as ``<s>[INST]role[/INST]content</s>``. The content concatenates the turn's parts in order: text is
inlined, while images, audio and documents become placeholders such as ``<|image|>``. The n-th placeholder in a
conversation maps to its n-th attachment, which records the URI and the number of tokens an encoder will substitute.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_add,
    when,
)

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_KINDS = ("image", "audio", "document")


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format.

    A token must not contain a backslash, and no token's first character may appear at a later position in any token.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    placeholder: str = "<|{}|>"

    def _controls(self, backslash_pattern: str) -> str:
        """Build a regex matching a control token's first character, followed by ``backslash_pattern`` and the rest."""
        tokens = [self.turn_start, self.role_start, self.role_end, self.turn_end]
        tokens += map(self.placeholder.format, ATTACHMENT_KINDS)
        return "|".join(
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in tokens
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control token, including already escaped ones."""
        return regexp_replace(text, self._controls(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, "(" + self._controls(r"\\++") + r")\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's unescaped ``role`` and ``content``."""

        def parse_turn(turn: Column) -> Column:
            role, content = (
                split_part(turn, lit(self.role_end), lit(part)) for part in (1, 2)
            )
            role = substr(role, lit(len(self.turn_start + self.role_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(content).alias("content"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments that contribute to the loss, with no separator."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment["text"])), ""
        )


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to a *piece*: a struct of ``kind``, rendered ``text``, ``uri`` and ``tokens``.

    Override a ``visit_`` method to match a different encoder. A missing or non-positive dimension, duration or page
    count is treated as one patch, frame or page.
    """

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 28
    frames_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown types are treated as text."""
        return reduce(
            lambda acc, kind: when(
                part["type"] == kind, getattr(self, f"visit_{kind}")(part)
            ).otherwise(acc),
            ATTACHMENT_KINDS,
            self.visit_text(part),
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part as escaped text, treating null as an empty string."""
        return _make_piece(
            "text",
            self.template.escape(coalesce(part["text"], lit(""))),
            lit(None),
            lit(None),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patch_cols, patch_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting one token per frame."""
        return self._attachment(
            "audio", part, _ceil_at_least_one(part["seconds"] * self.frames_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return self._attachment(
            "document", part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    def _attachment(self, kind: str, part: Column, num_tokens: Column) -> Column:
        return _make_piece(
            kind, lit(self.template.placeholder.format(kind)), part["uri"], num_tokens
        )


def text_parts(text: str | Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def format_turns(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each turn independently, given ``conv_id``, ``turn``, ``role`` and ``parts`` (array of ``PART_TYPE``).

    Returns ``conv_id``, ``turn``, ``segments`` (``text``, ``loss``) and ``attachments`` (``turn``, ``kind``, ``uri``,
    ``tokens``). Only text parts from ``trained_role`` contribute to the loss. Adjacent text parts are separated by a
    newline so they cannot combine into a control token. A null ``role`` or ``parts`` is treated as empty.
    """
    template = visitor.template
    role = coalesce("role", lit(""))
    pieces = col("pieces")

    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    def to_segment(piece: Column, index: Column) -> Column:
        is_text = piece["kind"] == "text"
        separator = when(
            is_text & (get(pieces, index - 1)["kind"] == "text"), "\n"
        ).otherwise("")
        return make_segment(
            concat(separator, piece["text"]), is_text & (role == trained_role)
        )

    def to_attachment(piece: Column) -> Column:
        return struct(
            "turn", *(piece[name].alias(name) for name in ("kind", "uri", "tokens"))
        )

    parts = coalesce("parts", array().cast(f"array<{PART_TYPE}>"))
    role_prefix = lit(template.turn_start + template.role_start)
    role_suffix = lit(template.role_end)
    header_text = concat(role_prefix, template.escape(role), role_suffix)
    header, footer = (
        array(make_segment(text, lit(False)))
        for text in (header_text, lit(template.turn_end))
    )
    return turns_df.select(
        "conv_id", "turn", "role", transform(parts, visitor.visit).alias("pieces")
    ).select(
        "conv_id",
        "turn",
        concat(header, transform(pieces, to_segment), footer).alias("segments"),
        transform(
            F.filter(pieces, lambda piece: piece["kind"] != "text"), to_attachment
        ).alias("attachments"),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Build one training example per ``conv_id`` from the same input schema as ``format_turns``.

    Each example has the ``formatted`` text, that text split into ``segments`` with loss flags, the ordered
    ``attachments`` and their total ``attachment_tokens``. Turns are ordered by ``turn`` (nulls last), then by formatted
    text. Duplicate rows are kept as repeated turns, rows with a null ``conv_id`` form one conversation, extra columns
    are ignored, and empty input gives empty output. Use ``format_turns`` for conversations too large for a single row.
    """
    sortable_turn = struct(col("turn").isNull(), "turn", "segments", "attachments")
    grouped = format_turns(turns_df, visitor, trained_role).groupBy("conv_id")
    examples_df = grouped.agg(
        sort_array(collect_list(sortable_turn)).alias("turns")
    ).select(
        "conv_id",
        flatten("turns.segments").alias("segments"),
        flatten("turns.attachments").alias("attachments"),
    )
    return examples_df.select(
        "conv_id",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        "attachments",
        aggregate("attachments.tokens", lit(0).cast("long"), try_add).alias(
            "attachment_tokens"
        ),
    )


def _make_piece(kind: str, text: Column, uri: Column, num_tokens: Column) -> Column:
    fields = {
        "kind": lit(kind),
        "text": text,
        "uri": uri.cast("string"),
        "tokens": num_tokens.cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value), lit(1))
