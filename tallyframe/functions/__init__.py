"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tallyframe.functions.text import (
    JAVA_SPACE,
    PY_SPACE,
    is_int32,
    is_int64,
    java_strip,
    py_strip,
    quote_count,
    split_unquoted_commas,
)

__all__ = [
    "JAVA_SPACE",
    "PY_SPACE",
    "is_int32",
    "is_int64",
    "java_strip",
    "py_strip",
    "quote_count",
    "split_unquoted_commas",
]
