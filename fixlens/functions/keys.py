"""Issue-key expressions: validation, extraction from commit messages, normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fixlens.functions.common import strip_ws

# An issue key: two or more upper-case ASCII letters or digits, a hyphen and
# decimal digits. Extraction needs no word boundary, so 'utf-8' upper-cased
# yields 'UTF-8' and 'xab-1' yields 'XAB-1'.
KEY_PATTERN = r"[A-Z0-9]{2,}-\p{Nd}+"

# A valid key only has to start like one: 'AB-1x' passes.
VALID_KEY_PREFIX = r"^[A-Z0-9]{2,}-\p{Nd}"


def is_valid_key(key: Column) -> Column:
    """True when the key starts like a tracker key; null gives false."""
    return F.coalesce(key.rlike(VALID_KEY_PREFIX), F.lit(False))


def key_mentions(message: Column) -> Column:
    """Every key-like token of the upper-cased message, in order and with repeats."""
    return F.regexp_extract_all(F.upper(message), F.lit(KEY_PATTERN), 0)


def normalize_key(key: Column) -> Column:
    """Upper-case a key and remove surrounding white space of any kind."""
    return F.upper(strip_ws(key))
