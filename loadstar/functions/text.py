"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that an export uses for "missing"; matched exactly, case-sensitively.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Every character Python's str.isspace() accepts (29 code points, U+0009 to U+3000).
# Spark's plain trim() removes only the ASCII space.
WHITESPACE = "".join(chr(code) for code in range(0x10000) if chr(code).isspace())


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the cell is null or exactly one of the tokens, else the cell."""
    return F.when(~col.isin(*tokens), col)


def strip(col: Column, chars: str = WHITESPACE) -> Column:
    """Remove leading and trailing characters of ``chars``; nulls stay null."""
    return F.btrim(col, F.lit(chars))


def title_case(col: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    Spark's initcap only starts words after spaces, so the text is split after
    every non-letter first; each piece then holds one run of letters at most.
    """
    pieces = F.split(col, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")
