"""Word tokens of threat names for word search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each Han character alone, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def name_tokens(c: Column | str) -> Column:
    """Array of lower-cased tokens; NULL text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)
