"""Text predicates and token counts shared by all jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, CR and LF.
TOKEN_PATTERN = r"[^ \t\r\n]+"
_TOKEN_RE = re.compile(TOKEN_PATTERN)

# Blank means empty or only spaces, tabs, CRs and LFs.
BLANK_PATTERN = r"^[ \t\r\n]*\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def count_tokens(c) -> Column:
    """Token count of a text column; null and empty text count 0."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(TOKEN_PATTERN)), F.lit(0)).cast("long")


def count_tokens_py(text: str | None) -> int:
    return 0 if not text else len(_TOKEN_RE.findall(text))
