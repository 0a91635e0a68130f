"""Lexical code metrics of a changed file's source text.

For C-family languages (Java, C, C++, Scala, Groovy, Go, JavaScript, PHP)
and Python, after removing comments and masking string literals:

- ``LoC``: non-blank lines;
- ``NoTokens``: lexical tokens (identifiers, numbers, strings, operators);
- ``NoMethods``: function or method headers;
- ``CyC``: functions plus decision points (McCabe's cyclomatic complexity
  summed over the file).

These are approximations from regular expressions, not a parser. A file
without source text or in another language gets 0 methods and null for the
other three.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File suffixes of the language families the metrics understand.
C_FAMILY_SUFFIXES = (".java", ".c", ".h", ".hpp", ".cpp", ".cc", ".cxx", ".scala", ".sc", ".groovy", ".go", ".js", ".php", ".cs")
PYTHON_SUFFIXES = (".py", ".py_in")

# Comments and strings in one pass, so neither is looked for within the other. Groups hold the quotes of a
# string, and repeats don't give back, so a long literal needs no stack.
_STRING = r"([\"'])(?:\\.|(?!\%d)[^\\\n])*+\%d"
_C_HIDDEN = r"/\*(?:[^*]|\*(?!/))*+\*/|//[^\n]*|" + _STRING % (1, 1)
_PY_HIDDEN = r"#[^\n]*|([\"'])\1\1(?s:(?!\1\1\1).)*+\1\1\1|" + _STRING % (2, 2)

_TOKEN = r"[A-Za-z_$][A-Za-z0-9_$]*|\d+(?:\.\d+)?|\"\"|''|[^\sA-Za-z0-9_$]"
_C_METHOD = (
    r"(?m)^[ \t]*(?:(?:public|private|protected|static|final|abstract|synchronized|native|def|func|function|override|inline|virtual)\s+){0,8}"
    r"(?:[\w<>\[\],.?*&:]+\s+){0,8}(?!(?:if|for|while|switch|catch|synchronized|return|new|else)\b)"
    r"[A-Za-z_$][\w$]*\s*\([^;{}()]*\)\s*(?:throws\s+[\w.,\s]+)?\{"
)
_C_DECISIONS = r"\b(?:if|for|while|case|catch)\b|&&|\|\||\?"
_PY_METHOD = r"(?m)^[ \t]*(?:async[ \t]+)?def[ \t]+\w+"
_PY_DECISIONS = r"\b(?:if|elif|for|while|except|and|or)\b"


def _ends_with_any(name: Column, suffixes) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.endswith(F.lower(name), F.lit(s))
    return F.coalesce(cond, F.lit(False))


def _non_blank_lines(text: Column) -> Column:
    return F.size(F.filter(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s", "")) != "")).cast("long")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def code_metric_columns(name: Column, source: Column):
    """``NoMethods``, ``LoC``, ``CyC`` and ``NoTokens`` for a file name and source text."""
    c_like = _ends_with_any(name, C_FAMILY_SUFFIXES) & source.isNotNull()
    python = _ends_with_any(name, PYTHON_SUFFIXES) & source.isNotNull()
    c_text = F.regexp_replace(source, _C_HIDDEN, "$1$1")
    py_text = F.regexp_replace(source, _PY_HIDDEN, "$1$1$2$2")
    text = F.when(c_like, c_text).when(python, py_text)
    methods = F.when(c_like, _count(text, _C_METHOD)).when(python, _count(text, _PY_METHOD))
    decisions = F.when(c_like, _count(text, _C_DECISIONS)).when(python, _count(text, _PY_DECISIONS))
    return [
        F.coalesce(methods, F.lit(0).cast("long")).alias("NoMethods"),
        _non_blank_lines(text).alias("LoC"),
        (F.greatest(methods, F.lit(1).cast("long")) + decisions).alias("CyC"),
        _count(text, _TOKEN).alias("NoTokens"),
    ]


def code_metrics(file_changes: DataFrame) -> DataFrame:
    """Per file change with source text: methods, lines of code, complexity and tokens."""
    name = F.substring_index(F.coalesce(F.col("new_path"), F.col("old_path")), "/", -1)
    return file_changes.where(F.col("source").isNotNull()).select(
        "repo", "commit_hash", "file_pos", name.alias("file_name"),
        *code_metric_columns(name, F.col("source")),
    )
