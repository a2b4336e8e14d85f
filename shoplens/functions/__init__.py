"""Column expressions shared by the batch and streaming jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Dates and windows are computed from epoch values and so do
not depend on the session time zone.
"""

from shoplens.functions.columns import (
    BLANK_TEXT,
    WORD_TOKEN_PATTERN,
    epoch_seconds,
    full_text,
    is_blank,
    lowered_text,
    micros,
    split_title_body,
    text_after_first_tab,
    too_long,
    too_long_columns,
    utc_day,
    window_end,
    window_start,
    word_tokens,
)

__all__ = [
    "BLANK_TEXT", "WORD_TOKEN_PATTERN", "epoch_seconds", "full_text", "is_blank",
    "lowered_text", "micros", "split_title_body", "text_after_first_tab",
    "too_long", "too_long_columns", "utc_day", "window_end", "window_start",
    "word_tokens",
]
