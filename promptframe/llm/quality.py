"""Quality rules for texts, above all how much of a text repeats itself.

Words are hashed once; rolling hashes of word n-grams of several lengths then show
which n-grams occur more than once, and the characters of all words inside them
are measured against all characters. Repeated lines are measured likewise. A text
is rejected when it has too few words, when a large part of it repeats, or when it
consists mostly of signs.

Words are runs of characters other than ASCII white space. A null or blank text has
no words and is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import whole_text
from promptframe.session import ship_package

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"


@dataclass(frozen=True)
class QualityRules:
    """The least number of words and the largest shares that a kept text may have."""

    least_words: int = 20
    window: int = 8
    repeat_words_pct: int = 30
    # Share of characters inside repeated n-grams, by n-gram length; shorter ones repeat by chance.
    repeat_chars: tuple[tuple[int, float], ...] = ((5, 0.40), (8, 0.30), (12, 0.25))
    repeat_line_chars: float = 0.30
    symbols_per_word: float = 0.50


_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(1 << 16, _BASE)])


def _powers(n: int) -> np.ndarray:
    """Powers of the base modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, _BASE)])
    return _POWERS[:n]


def repeated_words(hashes: np.ndarray, n: int) -> np.ndarray:
    """For every word whether an ``n``-gram around it occurs at least twice, the first time included."""
    inside = np.zeros(len(hashes), bool)
    windows = len(hashes) - n + 1
    if windows < 2:
        return inside
    # The sum over a window, brought to the same power for each, is its rolling hash.
    power = _powers(len(hashes))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * power[::-1])]
    rolling = (sums[n:] - sums[:-n]) * power[:windows]
    ordered = np.sort(rolling)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        starts = np.flatnonzero(np.isin(rolling, twice))
        edges = np.zeros(len(hashes) + 1, np.int64)
        edges[starts] += 1
        edges[starts + n] -= 1
        inside = np.cumsum(edges[:-1]) > 0
    return inside


FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "repeat_line_chars double, repeat_chars array<double>")


def measure(text: str, rules: QualityRules) -> tuple:
    """The values of ``FIELDS``: counts, and shares of all word characters."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, WHITE))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = repeated_words(hashes, rules.window)
    shares = []
    lengths = None
    for n, _ in rules.repeat_chars:
        inside = windows if n == rules.window else repeated_words(hashes, n)
        if inside.any() and lengths is None:
            lengths = np.array([len(w) for w in words] if text.isascii() else [len(w.decode()) for w in words])
        shares.append(float(lengths[inside].sum() / word_chars) if inside.any() else 0.0)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    seen: set[str] = set()
    copies = [line for line in lines if line in seen or seen.add(line)] if len(set(lines)) < len(lines) else []
    copied = sum(len(line) - sum(map(line.count, WHITE)) for line in copies)
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(copies), int(windows.sum()),
            copied / word_chars if word_chars else 0.0, shares)


def measures(text: Column, rules: QualityRules) -> Column:
    """``FIELDS`` of every whole text as a struct."""
    names = [f.split()[0] for f in FIELDS.split(", ")]

    @F.arrow_udf(f"struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>")
    def measured(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(measure(t.as_py(), rules) for t in texts))) or [[]] * len(names)
        kinds = [pa.int64()] * 5 + [pa.float64(), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measured(whole_text(text))


def base_failed(m: Column, rules: QualityRules) -> Column:
    return (m["n_words"] < rules.least_words) | (100 * m["n_repeat_words"] > rules.repeat_words_pct * m["n_words"])


def passes(m: Column, rules: QualityRules) -> Column:
    kept = ~base_failed(m, rules) & (m["repeat_line_chars"] <= rules.repeat_line_chars) \
        & (m["n_symbols"] <= rules.symbols_per_word * m["n_words"])
    for i, (_, most) in enumerate(rules.repeat_chars):
        kept &= m["repeat_chars"][i] <= most
    return kept


def judge(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules(), into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: all measures, ``base_failed`` and ``kept``. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    measured = docs.withColumn(into, measures(F.col(text), rules))
    m = F.col(into)
    return measured.withColumn(into, m.withField("base_failed", base_failed(m, rules)).withField("kept", passes(m, rules)))


def drop_poor(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with their own columns."""
    ship_package(docs.sparkSession)
    return docs.where(passes(measures(F.col(text), rules), rules))
