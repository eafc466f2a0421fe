"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.chat_layouts import LAYOUTS, Layout, with_turns
from larder.llm.columns import bind, array_prefix_sums, text_or_empty

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped so they cannot inject a turn or a ``reserved`` token: a backslash is inserted
    after the first character of each control token, as in ``<\/s>``, and literal backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError("a control string needs two characters and no backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_mask``, the offsets of the spans to train on."""

        def escape_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start), self.escape(turn.role), F.lit(self.role_end)
            )
            is_trained = turn.role.isin(*self.trained_roles)
            return F.struct(
                header.alias("head"),
                self.escape(turn.text).alias("body"),
                is_trained.alias("trained"),
            )

        def get_loss_span(turn: Column, turn_end_offset: Column) -> Column:
            end = turn_end_offset - len(self.turn_end)
            return F.when(
                turn.trained,
                F.struct((end - F.length(turn.body)).alias("start"), end.alias("end")),
            )

        def build_output(escaped_turns: Column) -> Column:
            rendered = F.transform(
                escaped_turns,
                lambda turn: F.concat(turn.head, turn.body, F.lit(self.turn_end)),
            )
            end_offsets = array_prefix_sums(
                F.transform(rendered, lambda turn: F.length(turn))
            )
            mask = F.array_compact(
                F.zip_with(escaped_turns, end_offsets, get_loss_span)
            )
            return F.struct(
                F.array_join(rendered, "").alias("formatted"), mask.alias("loss_mask")
            )

        return bind(F.transform(turns, escape_turn), build_output)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(rendered, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(rendered, self.role_end, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate and unescape the text spans selected by the loss mask."""

        # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
        def extract_span(span: Column, utf32: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * span.start + 1, 4 * (span.end - span.start)
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        texts = bind(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(
                loss_mask, lambda span: extract_span(span, utf32)
            ),
        )
        return self.unescape(F.array_join(texts, ""))


DEFAULT_TEMPLATE = ChatTemplate()


def collect_turns(df: DataFrame) -> DataFrame:
    """Group turn rows (``conv_id``, ``turn``, ``role``, ``text``) into an ordered ``turns`` array per ``conv_id``.

    A conversation is one training example, so it must fit in one row. Null roles and texts are treated as
    empty, null turn numbers sort last, ties are broken by role and text, and duplicate rows are preserved.
    Rows with a null ``conv_id`` form one conversation; other columns are ignored.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull().alias("last"), "turn", role, text)
        )
    )
    turns = F.transform(
        sorted_turns,
        lambda row: F.struct(row.role.alias("role"), row.text.alias("text")),
    )
    return df.groupBy("conv_id").agg(turns.alias("turns"))


def format_chats(
    records_df: DataFrame,
    column: str = "record",
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``formatted`` and ``loss_mask`` (code points, end exclusive) to JSON records.

    Records with an unknown layout are kept with nulls; see ``with_turns``, which also covers duplicates
    and empty input. Empty text produces an empty span, and text is never truncated. Existing columns
    with the four output names are replaced, and any ``turns`` column is dropped.
    """
    normalized_df = with_turns(records_df, column, layouts).drop(
        "formatted", "loss_mask"
    )
    return normalized_df.select(
        "*", F.inline(F.array(template.render(F.col("turns"))))
    ).drop("turns")


def audit_formatted(
    chats_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and hashes of the turns and trained text, using only ``formatted`` and ``loss_mask``."""
    formatted = F.col("formatted")
    parsed_df = chats_df.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.trained_text(formatted, F.col("loss_mask")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "layout",
    )
