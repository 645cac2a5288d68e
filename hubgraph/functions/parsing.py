"""Column expressions that parse edge lines and saved result lines.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation. A field is an id when it is an optional minus
sign followed by ASCII digits and the value fits a signed 64-bit integer;
leading zeros are allowed and dropped ('01' reads as 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional leading minus, then ASCII digits only (\z, unlike $,
# also refuses a trailing line terminator).
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Edge lines separate tokens with single spaces; saved results use tabs.
EDGE_SEPARATOR = " "
VALUE_SEPARATOR = "\t"


def parse_int64(field: Column) -> Column:
    """The field as BIGINT, or null when it is not a well-formed 64-bit integer."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def split_fields(line: Column, separator: str) -> Column:
    """Split at every separator, keeping empty fields (so field positions stay fixed)."""
    return F.split(line, separator, -1)


def split_fields_trailing_dropped(line: Column, separator: str) -> Column:
    """Split at every separator, then drop empty fields at the end only."""
    trimmed = F.regexp_replace(line, separator + r"+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, separator, -1)
    )


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, null when the line is shorter."""
    return F.get(parts, index)


def edge_src_dst(line: Column) -> tuple[Column, Column]:
    """(src, dst) of an edge line: tokens 1 and 2, null where not a valid id."""
    parts = split_fields(line, EDGE_SEPARATOR)
    return parse_int64(field(parts, 1)), parse_int64(field(parts, 2))


def vertex_value(line: Column) -> tuple[Column, Column]:
    """(vertex, value) of a saved result line: fields 0 and 1, null where invalid."""
    parts = split_fields(line, VALUE_SEPARATOR)
    return parse_int64(field(parts, 0)), parse_int64(field(parts, 1))


def edge_line_problem(line: Column) -> Column:
    """Why an edge line is malformed, or null when it is valid.

    Trailing empty tokens are dropped first, so 'e 5 ' has two tokens.
    """
    parts = split_fields_trailing_dropped(line, EDGE_SEPARATOR)
    return (
        F.when(F.size(parts) < 3, F.lit("too_few_tokens"))
        .when(parse_int64(field(parts, 1)).isNull(), F.lit("bad_src"))
        .when(parse_int64(field(parts, 2)).isNull(), F.lit("bad_dst"))
    )


def value_line_problem(line: Column) -> Column:
    """Why a saved result line is invalid, or null when it is valid."""
    parts = split_fields_trailing_dropped(line, VALUE_SEPARATOR)
    return (
        F.when(F.size(parts) < 2, F.lit("too_few_fields"))
        .when(parse_int64(field(parts, 0)).isNull(), F.lit("bad_vertex"))
        .when(parse_int64(field(parts, 1)).isNull(), F.lit("bad_value"))
    )


def k_from_file_name(name: Column) -> Column:
    """The hub count a file name selects: 2 for case1 or edges.txt, 20 for case2 or case3.

    Null when the name selects none; the match is case-sensitive.
    """
    return (
        F.when(name.contains("case1") | name.contains("edges.txt"), F.lit(2))
        .when(name.contains("case2") | name.contains("case3"), F.lit(20))
        .cast("int")
    )
