"""Text expressions behind the word digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code block: '{code', up to the next '}', then up to the next '{code}',
# shortest match, across lines.
CODE_BLOCK = r"(?s)\{code[^}]*+\}.*?\{code\}"

# A word token: a maximal run of letters (any script), numeric characters
# (any script, superscripts included) and '_'. Combining marks separate.
WORD = r"[\p{L}\p{N}_]+"

# A token made only of decimal digits, of any script.
NUMERIC_TOKEN = r"^\p{Nd}+$"


def strip_code_blocks(text: Column) -> Column:
    """Lower-case the text and remove its code blocks in one left-to-right pass.

    Nothing is inserted, so neighbouring words fuse; an unclosed block stays.
    """
    return F.regexp_replace(F.lower(text), CODE_BLOCK, "")


def word_tokens(text: Column) -> Column:
    """The word tokens of a text, in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def is_numeric_token(token: Column) -> Column:
    return token.rlike(NUMERIC_TOKEN)


def render_word_counts(ranked: Column) -> Column:
    """Render an ordered array of struct<word, n> as 'word:n word:n ...'."""
    return F.array_join(
        F.transform(ranked, lambda t: F.concat(t["word"], F.lit(":"), t["n"].cast("string"))),
        " ",
    )
