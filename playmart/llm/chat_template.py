"""Rendering turns as training text with a loss mask, and reading it back, in built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import let
from playmart.operators.joins import SkewedRows, lookup_join
from playmart.operators.numbering import with_dense_key
from playmart.storage.scratch import materialize

TURNS_PER_PART = 256

_TURN_SORT_COLUMNS = ("unplaced", "turn", "item", "role", "text")
_SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, the role, ``after_role``, the text and ``closing``.

    Inside roles and texts, a backslash is put after the first character of every control string
    and after every backslash. So no text can fake a turn, and dropping each backslash that
    precedes a character restores it.
    """

    opening: str = "<|"
    after_role: str = "|>\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        for mark in (self.after_role, self.closing):
            overlaps_itself = any(mark.endswith(mark[:n]) for n in range(1, len(mark)))
            if overlaps_itself or not any(control in mark for control in self.controls):
                raise ValueError(
                    f"{mark!r} must hold a control string and not end as it starts"
                )

    def escape(self, text: Column) -> Column:
        special = "|".join([r"\\", *map(_escape_regex, self.controls)])
        return F.regexp_replace(text, f"(?s)(?={special}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``item``, ``role`` and ``text``; other columns are ignored.

    Turns go in order of ``turn`` with nulls last, then of item, role and text. Repeated rows are
    all rendered. A null role or text is empty, long texts are kept whole, the rows with a null
    ``conv_id`` are one conversation, and no turns give no rows.

    Returns:
        ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, the ``start`` (from 0) and
        ``length`` in code points of each text of the ``loss_roles``. A conversation of over
        ``turns_per_part`` turns comes in parts 0, 1, ..., so that no task has to hold all of it.
    """
    rows = turns.select(
        # As text, a null id is a key like any other in a join.
        F.to_json(F.array("conv_id")).alias("key"),
        "conv_id",
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        "item",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )

    def piece(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return F.struct(
            F.concat(F.lit(template.opening), role, F.lit(template.after_role)).alias(
                "head"
            ),
            template.escape(turn["text"]).alias("body"),
            turn["role"].isin(*loss_roles).alias("learned"),
        )

    pieces = F.transform(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))), piece
    )
    texts = F.transform(
        "pieces", lambda p: F.concat(p["head"], p["body"], F.lit(template.closing))
    )
    return (
        _with_parts(rows, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(pieces.alias("pieces"))
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.array_join(texts, "").alias("text"),
            _loss_spans(F.col("pieces"), len(template.closing)).alias("loss_spans"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered text, as they were before escaping."""

    def turn(rendered: Column) -> Column:
        inner = F.substr(rendered, F.lit(len(template.opening) + 1))
        return let(
            F.split(inner, _escape_regex(template.after_role), 2),
            lambda parts: F.struct(
                template.unescape(parts[0]).alias("role"),
                template.unescape(parts[1]).alias("text"),
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, _escape_regex(template.closing)), ""), turn
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = TEMPLATE
) -> Column:
    """All of a rendered text that lies under its loss mask, unescaped, with nothing between."""
    parts = F.transform(
        loss_spans, lambda span: F.substr(text, span["start"] + 1, span["length"])
    )
    return template.unescape(F.array_join(parts, ""))


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):X}}}" for character in text)


def _with_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only long conversations are sorted and numbered for that."""
    long = materialize(
        rows.groupBy("key").count().filter(F.col("count") > turns_per_part)
    )
    whole = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if long.isEmpty():
        return rows.withColumns(whole)
    by_key = SkewedRows(rows, "key")
    long = long.select("key")
    numbered = with_dense_key(
        materialize(by_key.join(long, "semi")), "place", ["key", *_TURN_SORT_COLUMNS]
    )
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    firsts = materialize(
        numbered.groupBy("key").agg(F.min("place").alias("first"), n_parts)
    )
    parted = lookup_join(numbered, firsts, "key").select(
        *rows.columns,
        F.expr(f"(place - first) div {turns_per_part} AS part"),
        "n_parts",
    )
    return by_key.join(long, "anti").withColumns(whole).unionByName(parted)


def _loss_spans(pieces: Column, closing_length: int) -> Column:
    def advance(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["head"])
        length = F.length(piece["body"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(piece["learned"], F.array_append(done["spans"], span))
        end = start + length + closing_length
        return F.struct(end.alias("end"), spans.otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(
        F.lit(0).cast("long").alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(pieces, nothing, advance)["spans"]
