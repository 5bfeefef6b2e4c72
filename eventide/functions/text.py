"""Text expressions with the exact semantics of the jobs' tokenizers.

Two details differ from Spark's defaults and are handled here:

* trimming removes every character up to U+0020 (spaces, tabs, control characters), while
  Spark's ``trim`` removes spaces only;
* splitting drops trailing empty tokens, and a line made only of delimiters gives no tokens,
  while Spark's ``split`` keeps them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CTRL = r"[\x00-\x20]"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(col, rf"^{_CTRL}+|{_CTRL}+$", "")


def split_drop_trailing(col: Column, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, dropping trailing empty tokens.

    An empty string gives ``[""]``; a string made only of delimiters gives ``[]``.
    """
    d = re.escape(delimiter)
    stripped = F.regexp_replace(col, f"(?:{d})+$", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when((F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def tokenize(col: Column, delimiter: str = ",", lower: bool = False, trim: bool = False,
             drop_empty: bool = False) -> Column:
    """Tokens of a line as an array, with the optional lower-casing, trimming and filtering."""
    tokens = split_drop_trailing(col, delimiter)
    if lower or trim:
        def _norm(t: Column) -> Column:
            if lower:
                t = F.lower(t)
            if trim:
                t = strip_control(t)
            return t
        tokens = F.transform(tokens, _norm)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: F.length(t) > 0)
    return tokens
