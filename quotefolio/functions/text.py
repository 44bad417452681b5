"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def words(*texts: Column | str) -> Column:
    """Tokenize text columns into lowercase words in any Unicode script. Nulls yield no tokens."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(WORD_PATTERN), 0)
