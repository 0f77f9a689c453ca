"""String validation expressions and the default keyword tokenizer."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

Splitter = Callable[[Column], Column]

HAN_RANGE = "一-龥"

# Punctuation allowed in user-generated text, in addition to Han characters and ASCII letters and digits.
_ALLOWED_ASCII = '[]-_+{}:<>`?!~@#$%^&*()"'
_ALLOWED_CJK_PUNCTUATION = "·—‘“…、。【】！（），：；￥"


def is_filled(text: ColumnOrName) -> Column:
    """Check whether a string is non-null and non-empty. The result is never null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty, or only spaces and control characters. The result is never null."""
    return ~F.coalesce(as_column(text).rlike(r"[^\x00-\x20]"), F.lit(False))


def count_disallowed_characters(text: ColumnOrName) -> Column:
    """Count the code points in a string that are outside the allowed character set."""
    allowed_pattern = (
        rf"[{HAN_RANGE}A-Za-z0-9\Q{_ALLOWED_ASCII}\E{_ALLOWED_CJK_PUNCTUATION}]+"
    )
    return F.coalesce(
        F.length(F.regexp_replace(text, allowed_pattern, "")), F.lit(0)
    ).cast("bigint")


def keywords(text: ColumnOrName) -> Column:
    """Tokenize a string into lowercase sequences of Unicode letters and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda token: F.lower(token),
    )


def join_sorted_values(values: ColumnOrName) -> Column:
    """Sort an array of strings and join it into a comma-separated string."""
    return F.array_join(F.sort_array(values), ",")
