"""Normalize chat records from multiple JSON layouts into canonical turns using Spark built-ins.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each
distinct fingerprint is matched once against the declared layouts, which determines the mapping
for all its records. Supporting a new source only requires declaring a new ``Layout``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import optimization_barrier, let
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Maximum nesting depth of objects and arrays included in a fingerprint.
MAX_PATH_DEPTH = 6


@dataclass(frozen=True)
class TurnMapping:
    """Maps record fields to one turn or, if ``each`` is set, to a list of turns.

    Attributes:
        text: Paths whose non-empty values are joined with a blank line to form the text. A ``[]``
            segment concatenates an array's values, and also accepts a plain string in its place.
        role: A constant role, used unless ``role_at`` gives a path to read it from.
        each: The path of an array; the other paths are then relative to its elements.
        optional: Whether to omit the turn if its text is empty.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Turn mappings and role aliases for records that have all the ``required`` paths."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = TurnMapping(("system",), "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Order matters: each record uses the first matching layout.
LAYOUTS = (
    Layout(
        "message_list",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            TurnMapping(("content[].text",), role_at="role", each="messages"),
        ),
    ),
    Layout(
        "speaker_list",
        ("conversations[].from",),
        (_SYSTEM_TURN, TurnMapping(("value",), role_at="from", each="conversations")),
        _ROLE_ALIASES,
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            TurnMapping(("instruction", "input"), "user"),
            TurnMapping(("output",), "assistant"),
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("completion",), "assistant"),
        ),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            TurnMapping(("context", "question"), "user"),
            TurnMapping(("answer",), "assistant"),
        ),
    ),
    Layout(
        "authored_message",
        ("author.role", "content.parts"),
        (TurnMapping(("content.parts[]",), role_at="author.role"),),
    ),
    Layout(
        "message",
        ("role", "content"),
        (TurnMapping(("content[].text",), role_at="role"),),
    ),
    Layout(
        "speaker",
        ("from", "value"),
        (TurnMapping(("value",), role_at="from"),),
        _ROLE_ALIASES,
    ),
    Layout("turn", ("role", "text"), (TurnMapping(("text",), role_at="role"),)),
)


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the ``paths``, ``records`` count and ``layout`` per ``fingerprint`` of ``record``.

    The layout is null if none matches, as with null records and invalid JSON.
    """
    paths = F.col("paths")
    layout_matches = [
        F.when(
            F.size(F.array_except(F.lit(list(layout.required)), paths)) == 0,
            layout.name,
        )
        for layout in layouts
    ]
    return (
        _with_fingerprint(records.select("record"))
        .groupBy("fingerprint", "paths")
        .agg(F.count("*").alias("records"))
        .withColumn("layout", F.coalesce(*layout_matches))
    )


def with_layouts(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return ``conv_id``, ``turn`` and ``record`` with a ``fingerprint`` and nullable ``layout``."""
    layout_lookup = materialize(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_fingerprint(records.select("conv_id", "turn", "record")).drop(
        "paths"
    )
    return lookup_join(fingerprinted, layout_lookup, "fingerprint")


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``turn``, ``item``, ``role``, ``text`` and ``layout``.

    ``records`` has a JSON ``record`` with one or more turns, its ``conv_id``, and its position in
    the conversation as ``turn``; other columns are ignored. ``item`` is the zero-based index of a
    turn within its record. A missing or null role or text becomes an empty string, and long texts
    are not truncated. Duplicate records produce duplicate turns. Records that match no layout
    produce no turns; use ``with_layouts`` to identify them.
    """
    value = F.col("value")
    layout_name = F.col("layout")
    turns = F.coalesce(
        *(
            F.when(layout_name == layout.name, _extract_turns(value, layout))
            for layout in layouts
        )
    )
    return (
        with_layouts(records, layouts)
        .withColumn("value", optimization_barrier(F.try_parse_json("record")))
        .select("conv_id", "turn", "layout", F.posexplode(turns).alias("item", "said"))
        .select("conv_id", "turn", "item", "said.role", "said.text", "layout")
    )


def field_paths(value: Column) -> Column:
    """Return the sorted, distinct field paths in a variant, up to ``MAX_PATH_DEPTH`` levels deep."""

    def make_node(path: Column, child: Column) -> Column:
        return F.struct(path.alias("path"), child.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        fields = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent["value"], "$", "array<variant>")
        prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(F.concat(prefix, entry["key"]), entry["value"]),
            ),
            F.transform(
                elements,
                lambda element: make_node(F.concat(path, F.lit("[]")), element),
            ),
            F.array(),
        )

    def collect_paths(nodes: Column, depth: int) -> Column:
        next_level = F.flatten(F.transform(nodes, get_children))
        if depth == 1:
            return next_level["path"]
        return let(
            next_level,
            lambda children: F.concat(
                children["path"], collect_paths(children, depth - 1)
            ),
        )

    return F.sort_array(
        F.array_distinct(
            collect_paths(F.array(make_node(F.lit(""), value)), MAX_PATH_DEPTH)
        )
    )


def _with_fingerprint(records: DataFrame) -> DataFrame:
    with_paths = records.withColumn(
        "paths", optimization_barrier(field_paths(F.try_parse_json("record")))
    )
    return with_paths.withColumn("fingerprint", F.sha2(F.to_json("paths"), 256))


def _extract_turns(record: Column, layout: Layout) -> Column:
    return F.concat(
        *(
            _extract_mapped_turns(record, mapping, layout.role_names)
            for mapping in layout.turns
        )
    )


def _extract_mapped_turns(
    record: Column, mapping: TurnMapping, role_names: Mapping[str, str]
) -> Column:
    def build_turn(value: Column) -> Column:
        role = (
            F.lit(mapping.role)
            if mapping.role_at is None
            else _extract_text(value, mapping.role_at)
        )
        mapped_roles = [
            F.when(role == alias, canonical) for alias, canonical in role_names.items()
        ]
        parts = F.array_remove(
            F.array(*(_extract_text(value, path) for path in mapping.text)), ""
        )
        return F.struct(
            F.coalesce(*mapped_roles, role, F.lit("")).alias("role"),
            F.array_join(parts, "\n\n").alias("text"),
        )

    values = (
        F.array(record)
        if mapping.each is None
        else _get_path(record, mapping.each, "array<variant>")
    )
    turns = F.transform(F.coalesce(values, F.array()), build_turn)
    return (
        F.filter(turns, lambda turn: turn["text"] != "") if mapping.optional else turns
    )


def _extract_text(value: Column, path: str) -> Column:
    prefix, array_marker, suffix = path.partition("[]")
    if not array_marker:
        return _get_path(value, path, "string")
    parts = F.transform(
        _get_path(value, prefix, "array<variant>"),
        lambda part: _extract_text(part, suffix[1:]),
    )
    return F.coalesce(F.array_join(parts, ""), _get_path(value, prefix, "string"))


def _get_path(value: Column, path: str, sql_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", sql_type)
