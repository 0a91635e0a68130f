"""File-change expressions: path resolution, source and test flags, classes, buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes that mark source code, compared case-sensitively.
# '.cpp.rb' is one suffix: plain '.cpp' and '.rb' files do not count as source.
SOURCE_SUFFIXES = (
    ".clj", ".scala", ".java", ".py", ".sc", ".js", ".c", ".hpp", ".cpp.rb", ".go",
    ".groovy", ".pl", ".pm", ".t", ".pod", ".sh", ".h", ".php", ".sql_in", ".py_in",
)

# The same list with '.cpp' and '.rb' as suffixes of their own.
SEPARATE_SUFFIXES = tuple(s for s in SOURCE_SUFFIXES if s != ".cpp.rb") + (".cpp", ".rb")

# Substrings of a path that mark test code, compared case-sensitively.
TEST_PATH_CLUES = ("test/", "tests/", "/test")

NON_SRC, SRC, TEST = "NonSrc", "Src", "Test"
ADD, DEL, MOD = "Add", "Del", "Mod"


def file_path(old_path: Column, new_path: Column) -> Column:
    """The path of a change: the old path, else the new one."""
    return F.coalesce(old_path, new_path)


def file_name(old_path: Column, new_path: Column) -> Column:
    """The name of a changed file: the last part of the new path, else of the old one."""
    return F.substring_index(F.coalesce(new_path, old_path), "/", -1)


def is_source(name: Column, suffixes=SOURCE_SUFFIXES) -> Column:
    """True when the file name ends with a source suffix; null gives false."""
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | F.endswith(name, F.lit(suffix))
    return F.coalesce(cond, F.lit(False))


def is_test(path: Column, clues=TEST_PATH_CLUES) -> Column:
    """True when the path contains a test clue; null gives false."""
    cond = F.lit(False)
    for clue in clues:
        cond = cond | F.contains(path, F.lit(clue))
    return F.coalesce(cond, F.lit(False))


def file_class(src: Column, test: Column) -> Column:
    """NonSrc unless the name is source; then Test when the path is a test path, else Src."""
    return F.when(~src, F.lit(NON_SRC)).when(test, F.lit(TEST)).otherwise(F.lit(SRC))


def change_bucket(change_type: Column) -> Column:
    """Add for ADD, Del for DELETE, Mod for anything else (renames, copies, unknown, null)."""
    return (
        F.when(change_type == "ADD", F.lit(ADD))
        .when(change_type == "DELETE", F.lit(DEL))
        .otherwise(F.lit(MOD))
    )
