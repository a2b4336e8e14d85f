"""Intermediate tables in the folder that all executors share, and columns whatever their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.files import stored

__all__ = ["columns_of", "free_name", "stored"]


def columns_of(df: DataFrame, but: Sequence[str] = ()) -> list[Column]:
    """All columns of ``df`` except some names, without regard to case. Names may hold dots."""
    left_out = {name.lower() for name in but}
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if name.lower() not in left_out]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
