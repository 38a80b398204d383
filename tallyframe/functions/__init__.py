"""Column expressions shared by the readers and operators."""

from tallyframe.functions.text import (
    CTRL_CHARS,
    WHITESPACE_CHARS,
    WHITESPACE_RUN,
    drop_trailing,
    java_double_text,
    split_fields,
    strict_int,
    strict_long,
    strict_timestamp,
    trim_ctrl,
)

__all__ = [
    "CTRL_CHARS",
    "WHITESPACE_CHARS",
    "WHITESPACE_RUN",
    "drop_trailing",
    "java_double_text",
    "split_fields",
    "strict_int",
    "strict_long",
    "strict_timestamp",
    "trim_ctrl",
]
