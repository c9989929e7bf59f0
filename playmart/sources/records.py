"""Validation of raw JSON records against a feed's declared types and widths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_values
from playmart.operators.sizes import ensure_min_parallelism
from playmart.sources.feeds import Feed, split_json_path
from playmart.tables import Field


def is_not_blank() -> Column:
    """Check whether a raw record has non-whitespace text. Blanks are neither valid nor invalid."""
    return F.col("raw_text").rlike(r"\S")


def parse_objects(
    raw_df: DataFrame, field_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse non-blank records into an ``object`` column; see ``json_values.parse_wrapped_json``."""
    return (
        ensure_min_parallelism(raw_df.filter(is_not_blank()))
        .selectExpr(
            "file_path",
            "raw_text",
            f"{json_values.parse_wrapped_json('raw_text', field_types)} AS pair",
        )
        .withColumn(
            "object", F.expr(json_values.unwrap_json_object("raw_text", "pair"))
        )
        .drop("pair")
    )


def validate_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse, cast and validate every non-blank raw record.

    The result has the columns of the feed's staging and quarantine tables. Valid records have a
    null ``reason`` and ``raw_text``. For invalid records, ``reason`` is one of:

    - ``malformed``: the text is not exactly one JSON object;
    - ``too_long``: a string exceeds its column's width;
    - ``bad_value``: a value doesn't fit its type, such as an object, a fraction or an overflow;

    and ``column_name`` is the first invalid column. Missing fields and JSON nulls become nulls.
    """
    value_exprs = map(_typed_value_sql, feed.table.fields, feed.paths)
    columns = feed.table.columns
    typed_df = _with_raw_values(raw_df, feed).selectExpr(
        "file_path",
        "raw_text",
        "is_object",
        *(f"{sql} AS `{name}`" for name, sql in zip(columns, value_exprs)),
        *(f"`_{name}` IS NOT NULL AS `_has_{name}`" for name in columns),
    )
    return _select_with_pushdown_barrier(
        typed_df.selectExpr("*", f"{_first_error_sql(feed)} AS fault"),
        *(f"`{name}`" for name in columns),
        f"{json_values.quote_literal(feed.name)} AS source",
        "file_path",
        "IF(fault IS NULL, NULL, raw_text) AS raw_text",
        "substring_index(fault, ':', 1) AS reason",
        "IF(is_object, substring_index(fault, ':', -1), NULL) AS column_name",
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull("reason"))


def filter_invalid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull("reason"))


def _select_with_pushdown_barrier(df: DataFrame, *exprs: str) -> DataFrame:
    """Apply ``selectExpr`` through a single-row generator to block predicate pushdown.

    Otherwise Spark inlines the expressions into later filters and parses each record repeatedly.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(exprs)})))")


def _with_raw_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each record once, adding ``is_object`` and each column's raw text as ``_<column>``."""
    mapping = [
        (field, *split_json_path(path))
        for field, path in zip(feed.table.fields, feed.paths)
    ]
    # Strings are cheapest to parse, but only variants preserve full numeric precision and nesting.
    field_types = dict.fromkeys(feed.mapped_fields, "string")
    field_types |= {
        key: "variant"
        for field, key, subpath in mapping
        if subpath or field.type != "string"
    }
    aliases = {key: f"member_{index}" for index, key in enumerate(field_types)}
    raw_exprs = (
        _raw_value_sql(field, aliases[key], subpath) for field, key, subpath in mapping
    )
    return (
        parse_objects(raw_df, field_types)
        .selectExpr("file_path", "raw_text", "object IS NOT NULL", "object.*")
        .toDF("file_path", "raw_text", "is_object", *aliases.values(), "end")
        .selectExpr(
            "*",
            *(
                f"{sql} AS `_{name}`"
                for name, sql in zip(feed.table.columns, raw_exprs)
            ),
        )
    )


def _raw_value_sql(field: Field, column: str, subpath: str) -> str:
    """Build SQL to extract ``subpath`` as text. For boolean fields, strings keep their quotes."""
    path = json_values.quote_literal("$" + subpath)
    if field.type == "boolean":
        return f"nullif(to_json(try_variant_get({column}, {path})), 'null')"
    return (
        f"try_variant_get({column}, {path}, 'string')"
        if subpath
        else f"CAST({column} AS string)"
    )


def _typed_value_sql(field: Field, path: str) -> str:
    raw_col = f"`_{field.name}`"
    if field.type == "string":
        return json_values.as_text(raw_col, "raw_text", path)
    if field.type == "boolean":
        return json_values.as_boolean(raw_col)
    return json_values.as_number(raw_col, field.type)


def _first_error_sql(feed: Feed) -> str:
    """Build SQL for the first error: ``malformed``, ``<reason>:<column>``, or null if valid."""
    cases = ["WHEN NOT is_object THEN 'malformed'"]
    for name, _, width in feed.table.fields:
        cases.append(f"WHEN `_has_{name}` AND `{name}` IS NULL THEN 'bad_value:{name}'")
        if width is not None:
            cases.append(
                f"WHEN octet_length(`{name}`) > {width} THEN 'too_long:{name}'"
            )
    return f"CASE {' '.join(cases)} END"
