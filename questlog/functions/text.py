"""Text helpers: Unicode-aware stripping, code-point prefixes and word splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding Unicode whitespace (tabs, CR, LF, NBSP, thin and ideographic spaces).
# Spark's trim() removes only ASCII spaces, so a Unicode-mode regex is used instead.
_SURROUNDING_SPACE = r"(?U)\A\s+|\s+\z"

# A word is a maximal run of Unicode letters or digits; splitting on \W would cut
# accented words such as 'furtività'.
_NON_WORD = r"[^\p{L}\p{N}]+"


def strip_space(text: Column) -> Column:
    """Remove surrounding Unicode whitespace, keeping inner whitespace and newlines."""
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def first_code_points(text: Column, n: int) -> Column:
    """The first ``n`` code points of a string (Spark strings count code points)."""
    return F.substring(text, 1, n)


def words(text: Column) -> Column:
    """Lower-cased words of a string as an array; null text has no words."""
    parts = F.split(F.lower(text), _NON_WORD, -1)
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda w: w != "")
