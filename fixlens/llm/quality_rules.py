"""Judge the quality of documents by rules, with column expressions only.

Each rule is evaluated once. A ledger keeps its outcome as a bit of ``failed``, next to the
measurements. A policy is a named set of rules, so a new version of it is applied
to the ledger without reading a text again, and so is the question what each rule removes by itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixlens.llm.common import with_columns

_SPACE = r"\x20\x09-\x0D"

#: Rules by the place of their bit: what makes a document fail.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
}

#: Rules of each version of the policy.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "short_words", "capitals"],
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a document of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, the bits of the rules that a document fails, to ``docs``.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier
    line, ``n_repeat_words`` words in a window of three that the text has twice or more, and ``n_capitals`` the letters A-Z.

    A null text has no words. Rows and other columns stay as they are, but columns of these names are replaced. Windows are
    compared by hashes of 64 bits less those of the text's number of words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    split = docs.withColumn("_words", F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, f"[{_SPACE}]+")))
    bits, last = F.length(F.bin(F.size("_words"))), F.size("_words") - 3
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    # Each number is a window's hash with its place in the low bits; sorting brings equal windows together.
    windows = F.when(last >= 0, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.call_function("shiftleft", window(i), F.col("_bits")) + i
    ))).otherwise(F.array().cast("array<bigint>"))
    placed = split.withColumn("_bits", bits).withColumn("_windows", windows)
    hashed = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    beside = lambda x, i: F.coalesce(hashed(x) == hashed(F.get("_windows", i)), F.lit(False))
    again = F.filter("_windows", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    place = lambda x: (x - F.call_function("shiftleft", hashed(x), F.col("_bits"))).cast("int")
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(place(x), place(x) + 1, place(x) + 2))))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    measures = {
        "n_words": F.size("_words"), "word_chars": F.char_length(F.array_join("_words", "")), "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(covered), "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
    }
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in measures]
    # A generator, so that a filter on the ledger doesn't repeat the measurements for each of its conditions.
    row = F.struct(*(value.cast("long").alias(name) for name, value in measures.items()))
    measured = placed.withColumn("_lines", lines).select(*others, F.inline(F.array(row)))
    bit = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return with_columns(measured, {"failed": sum(bit[1:], bit[0]).cast("long")})


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that the policy would keep without it."""
    own = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = ledger.groupBy(own.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = counts.select("bits", "n", F.explode(rules).alias("r"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"), count(F.col("bits") == F.col("r.bit")).alias("failed_only_this")
    )
