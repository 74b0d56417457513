"""Small shared pieces: the white-space class, word counts and packed rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text itself; a null text counts as an empty one."""
    return F.coalesce(text.cast("string"), F.lit(""))


def packed(rows: DataFrame, *columns: Column) -> DataFrame:
    """``row`` (all columns of ``rows`` as one struct) beside the working columns given.

    Working columns then never clash with names the caller's table happens to use.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *columns)


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The caller's own columns again, in their order."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in columns])


def parts(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Parts of a column of texts with ``most_bytes`` together, or of one text; none if it is empty."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(start, end - start)
        start = end


def grouped(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first column and the texts of the second, in the parts that ``parts`` makes of each batch."""
    for batch in batches:
        done = 0
        for part in parts(batch.column(1), most_bytes):
            yield batch.column(0).slice(done, len(part)), part
            done += len(part)
