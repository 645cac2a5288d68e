"""Scalar column expressions used by the sources and operators."""

from hubgraph.functions.parsing import (
    edge_line_problem,
    edge_src_dst,
    k_from_file_name,
    parse_int64,
    value_line_problem,
    vertex_value,
)

__all__ = [
    "edge_line_problem",
    "edge_src_dst",
    "k_from_file_name",
    "parse_int64",
    "value_line_problem",
    "vertex_value",
]
