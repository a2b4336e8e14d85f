"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or
# underscores, read from lower-cased text. No stop words are removed.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Words for the title/body split are runs of non-whitespace, where whitespace
# is any Unicode white space character.
_WORD_PATTERN = r"(?U)\S+"

# Title and text joined by one space give exactly this when both are empty.
BLANK_TEXT = " "

_MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Timestamp cut down to whole epoch seconds (BIGINT)."""
    return F.unix_seconds(_col(ts))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def window_start(ts: str | Column, seconds: int = 60) -> Column:
    """Start of the epoch-aligned tumbling window [s, s + seconds) holding ts."""
    secs = F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds)) * F.lit(seconds)
    return F.timestamp_seconds(secs)


def window_end(ts: str | Column, seconds: int = 60) -> Column:
    """End (exclusive) of the tumbling window holding ts."""
    secs = (F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds)) + 1) * F.lit(seconds)
    return F.timestamp_seconds(secs)


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def full_text(title: str | Column = "review_title",
              text: str | Column = "review_text") -> Column:
    """Title, one space and text; NULL when either part is NULL."""
    return F.concat(_col(title), F.lit(" "), _col(text))


def is_blank(title: str | Column = "review_title",
             text: str | Column = "review_text") -> Column:
    """True only when title and text are both ''; NULL parts are not blank."""
    return F.coalesce(full_text(title, text) == F.lit(BLANK_TEXT), F.lit(False))


def lowered_text(text: str | Column) -> Column:
    """Lower-case by full Unicode case mapping."""
    return F.lower(_col(text))


def word_tokens(text: str | Column) -> Column:
    """Tokens of the lower-cased text in text order; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN_PATTERN), 0)


def text_after_first_tab(line: str | Column) -> Column:
    """Drop one trailing carriage return, then keep what follows the first tab.

    A line without a tab is kept whole; later tabs stay in the text.
    """
    trimmed = F.regexp_replace(_col(line), F.lit(r"\r\z"), F.lit(""))
    return F.element_at(F.split(trimmed, "\t", 2), -1)


def split_title_body(message: str | Column, words: int = 3) -> tuple[Column, Column]:
    """First ``words`` words and the remaining words, each single-spaced."""
    tokens = F.regexp_extract_all(_col(message), F.lit(_WORD_PATTERN), 0)
    title = F.array_join(F.slice(tokens, 1, words), " ")
    rest_len = F.greatest(F.size(tokens) - F.lit(words), F.lit(0))
    body = F.array_join(F.slice(tokens, F.lit(words + 1), rest_len), " ")
    return title, body


def too_long(c: str | Column, width: int) -> Column:
    """True when the value has more than ``width`` Unicode characters."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(width), F.lit(False))


def too_long_columns(widths: dict[str, int]) -> Column:
    """Names of the columns whose values exceed their widths, in order."""
    flags = [F.when(too_long(name, width), F.lit(name)) for name, width in widths.items()]
    return F.array_compact(F.array(*flags))
