"""Helpers for texts and lists that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything in ASCII but digits and lower-case letters separates words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other letters keep their case. Null gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separator: str) -> Column:
    """The lower-cased words of a text in order; none for null or empty texts."""
    return F.array_remove(F.split(ascii_lower(text), separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it.

    Inside lambda functions the optimizer may otherwise repeat an expression for every element.
    """
    return F.transform(F.array(value), body)[0]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in a fixed fold by its id; null ids fall in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def list_items(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The numbers of each list as a view, None for a null list."""
    numbers, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for begin, end, known in zip(ends[:-1].tolist(), ends[1:].tolist(), lists.is_valid().to_pylist()):
        yield numbers[begin:end] if known else None
