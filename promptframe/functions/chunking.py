"""Recursive character chunking of long texts.

Rule: sizes count code points. Separators, by priority, are a blank line, a
newline, a space, then single characters. A text is split on the first separator
it contains, each separator kept at the start of the piece after it. Pieces are
packed greedily up to ``chunk_size``; a piece that is too long on its own closes
the current chunk and is split again with the remaining separators. With
``chunk_overlap`` > 0 a new chunk starts with the trailing whole pieces of the
previous one, totalling at most ``chunk_overlap``, as far as the next piece still
fits. Chunks are stripped of ASCII white space at both ends and empty chunks are
dropped.

The splitter is a small per-row helper; Spark runs it in an Arrow-batched pandas
UDF and ``posexplode`` turns the arrays into rows, with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.session import ship_package

DEFAULT_SEPARATORS = ("\n\n", "\n", " ", "")
_ASCII_WS = string.whitespace


def _piece_starts(text: str, start: int, end: int, separator: str) -> list[int]:
    """Where the pieces of ``text[start:end]`` begin; a separator belongs to the piece after it."""
    if not separator:
        return list(range(start, end))
    starts, at = [start], text.find(separator, start, end)
    while at >= 0:
        if at > start:
            starts.append(at)
        at = text.find(separator, at + len(separator), end)
    return starts


def _chunk_spans(text: str, start: int, end: int, separators: tuple[str, ...], size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Start and end of every chunk of ``text[start:end]``, white space at the ends included."""
    level = next((i for i, s in enumerate(separators) if text.find(s, start, end) >= 0), len(separators))
    if level == len(separators):
        yield start, end
        return
    starts = _piece_starts(text, start, end, separators[level])
    first = 0  # number of the piece that the open chunk begins with
    for n, (at, until) in enumerate(zip(starts, [*starts[1:], end])):
        if until - at > size:
            if starts[first] < at:
                yield starts[first], at
            yield from _chunk_spans(text, at, until, separators[level + 1:], size, overlap)
            first = n + 1
        elif until - starts[first] > size:
            yield starts[first], at
            while at - starts[first] > overlap or until - starts[first] > size:
                first += 1
    if first < len(starts):
        yield starts[first], end


def check_sizes(chunk_size: int, chunk_overlap: int) -> None:
    if chunk_size <= 0 or not 0 <= chunk_overlap < chunk_size:
        raise ValueError(f"need 0 <= chunk_overlap < chunk_size, got {chunk_overlap}, {chunk_size}")


def split_text(text: str | None, chunk_size: int = 3000, chunk_overlap: int = 0,
               separators: tuple[str, ...] = DEFAULT_SEPARATORS) -> list[str]:
    """Chunks of one text; null or blank text gives no chunks."""
    check_sizes(chunk_size, chunk_overlap)
    if text is None or text.strip(_ASCII_WS) == "":
        return []
    spans = _chunk_spans(text, 0, len(text), tuple(separators), chunk_size, chunk_overlap)
    return [chunk for a, b in spans if (chunk := text[a:b].strip(_ASCII_WS))]


def split_column(c: Column | str, chunk_size: int = 3000, chunk_overlap: int = 0) -> Column:
    """``array<string>`` of chunks for a text column (empty array for null or blank)."""
    ship_package()
    check_sizes(chunk_size, chunk_overlap)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, chunk_size, chunk_overlap))

    return _chunks(F.col(c) if isinstance(c, str) else c)
