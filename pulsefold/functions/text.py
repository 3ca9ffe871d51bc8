"""Key-name helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# camelCase to snake_case: a capital that starts a lower-case word, then a
# capital after a lower-case letter or digit, then lower-case everything.
WORD_START = r"(.)([A-Z][a-z]+)"
WORD_BREAK = r"([a-z0-9])([A-Z])"

_WORD_START_RE = re.compile(WORD_START)
_WORD_BREAK_RE = re.compile(WORD_BREAK)


def snake_case(col: Column) -> Column:
    """camelCase -> snake_case as a built-in expression (avgHRV -> avg_hrv)."""
    step1 = F.regexp_replace(col, WORD_START, "$1_$2")
    return F.lower(F.regexp_replace(step1, WORD_BREAK, "$1_$2"))


def snake_case_py(name: str) -> str:
    """The same rule for use inside tasks that rewrite whole documents."""
    step1 = _WORD_START_RE.sub(r"\1_\2", name)
    return _WORD_BREAK_RE.sub(r"\1_\2", step1).lower()
