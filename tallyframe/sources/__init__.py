"""Typed readers for the raw inputs and writers for the text reports and object files."""
from tallyframe.sources.ratings import parse_ratings, rating_rejects, read_ratings
from tallyframe.sources.reports import write_lines
from tallyframe.sources.tables import read_lines, read_table

__all__ = [
    "parse_ratings",
    "rating_rejects",
    "read_lines",
    "read_ratings",
    "read_table",
    "write_lines",
]
