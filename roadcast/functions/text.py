"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.config import MISSING_TOKENS


def is_missing_text(col: Column, tokens=MISSING_TOKENS) -> Column:
    """True when the text is null or exactly one of the missing tokens."""
    return col.isNull() | col.isin(list(tokens))


def clean_text(col: Column, tokens=MISSING_TOKENS) -> Column:
    """Null for missing tokens; any other text is kept byte for byte."""
    return F.when(~col.isin(list(tokens)), col)


def title_case(col: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter, and
    lower-case every other letter (so ``non-corridor`` becomes ``Non-Corridor``,
    which ``initcap`` would not give)."""
    pieces = F.split(col, r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )
