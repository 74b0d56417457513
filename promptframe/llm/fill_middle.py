"""Fill-in-the-middle training texts: two cuts, and the part between them moved to the end.

A text is cut after a number of units, characters or words, drawn for each cut.
Texts are handled as UTF-8 in blocks of fixed size. A Fenwick tree over the blocks
stores how many units and how many characters begin in each; descending it by powers
of two finds the block of a cut, and only that block is searched for the exact place.

A text keeps its order (form ``plain``) if it is empty, if it holds one of the
marks, or if its draw says so. The others become ``psm`` (prefix, suffix, middle) or
``spm`` (suffix first), each part behind its mark, from which ``original_text``
rebuilds the text. A null text counts as empty. All draws follow from the seed and
the row's key, so reruns agree; rows with equal keys, or none, share their draws.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import whole_text
from promptframe.session import ship_package

BLOCK = 1024
MARKS = ("<P>", "<S>", "<M>")
RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,text:string>"


def character_starts(raw: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text begins a character."""
    return raw & 0xC0 != 0x80


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Whether each byte begins a word, a run without ASCII white space."""
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    return inside & ~np.r_[False, inside[:-1]]


UNITS = {"character": character_starts, "word": word_starts}


class Blocks:
    """A text's blocks with their counts of units and characters in a Fenwick tree."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK):
        raw = np.frombuffer(text, np.uint8)
        self.size, self.block = len(raw), block
        self.characters = character_starts(raw)
        self.units = self.characters if unit == "character" else UNITS[unit](raw)
        edges = np.arange(0, self.size, block)
        self.tree = np.zeros((len(edges) + 1, 2), np.int64)
        if self.size:
            self.tree[1:, 0] = np.add.reduceat(self.units, edges, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(self.characters, edges, dtype=np.int64)
        self.n = int(self.tree[:, 0].sum())
        step = 1
        while step < len(self.tree):  # each node adds the one half its width before it
            upper = self.tree[2 * step::2 * step]
            upper += self.tree[step::2 * step][:len(upper)]
            step *= 2

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters before the place that has ``units`` units before it."""
        if units == 0:
            return 0, 0
        at, left, characters = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] <= left:
                at += step
                left -= int(self.tree[at, 0])
                characters += int(self.tree[at, 1])
            step >>= 1
        start = at * self.block
        if start >= self.size:
            return self.size, characters
        own = np.flatnonzero(self.units[start:start + self.block])
        end = start + int(own[left]) if left < len(own) else self.size
        return end, characters + int(np.count_nonzero(self.characters[start:end]))


def rearranged(text: bytes, form: str | None, first: int, second: int, unit: str, marks: tuple[bytes, ...]) -> tuple:
    """The values of ``RESULT`` for one text; without a form it stays plain."""
    blocks = Blocks(text, unit)
    if form is None:
        return blocks.n, "plain", None, None, text
    low, high = sorted((first % (blocks.n + 1), second % (blocks.n + 1)))
    (a, before), (b, until) = blocks.cut(low), blocks.cut(high)
    prefix, suffix, middle = (mark + part for mark, part in zip(marks, (text[:a], text[b:], text[a:b])))
    parts = (prefix, suffix, middle) if form == "psm" else (suffix, prefix, middle)
    return blocks.n, form, before, until - before, b"".join(parts)


def with_middle_last(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "fim", unit: str = "character", seed: int = 1,
                     share: int = 90, suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with ``into``: the units ``n``, the form, the characters of prefix and middle (null if plain) and the new text.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix first.
    ``unit`` is ``character`` or ``word``. A column named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    raw_marks = tuple(m.encode() for m in marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    whole = whole_text(F.col(text))
    marked = whole.contains(marks[0]) | whole.contains(marks[1]) | whole.contains(marks[2])
    form = F.when((whole != "") & ~marked & (third % 100 < share), F.when(fourth % 100 < suffix_first, "spm").otherwise("psm"))

    @F.arrow_udf(RESULT)
    def rearrange(texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), forms.to_pylist(), firsts.to_pylist(), seconds.to_pylist())
        columns = list(zip(*(rearranged(t.as_py(), f, a, b, unit, raw_marks) for t, f, a, b in rows))) or [()] * 5
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[4] = arrays[4].cast(pa.string())
        return pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "text"])

    # Marked as if it could give another result each time: otherwise each field used would rearrange the text again.
    return docs.withColumn(into, rearrange.asNondeterministic()(whole, form, first, second))


def original_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text before it was rearranged."""
    parts = F.split(text, "|".join(rf"\Q{m}\E" for m in marks))
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", text).otherwise(F.concat(prefix, parts[3], suffix))
