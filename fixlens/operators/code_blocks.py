"""Word tokens of texts joined from ordered pieces, when a code block spans pieces.

A group's text is its pieces joined by newlines, lower-cased, with every code
block removed left to right: '{code', up to the next '}', then up to the next
'{code}', shortest match, across lines. Nothing is put in a block's place, so
the words on either side of it fuse. A block that never closes stays, and so
does everything after it.

What a piece keeps depends on whether a block is open where it begins. Reading a
group in order would tell, but one group can hold most pieces. So the pieces
are sorted into ranges, which may cut a group anywhere:

1. A piece maps the state in which it begins to the state in which it ends. Within each range, these
   small maps are composed for every piece that comes before another.
2. The maps of whole ranges are composed in the same way, which tells the state at the start of each range,
   and so of each piece.
3. All pieces are then cut and tokenized at once, by text functions.

Words that fuse across a block are rare. They are put together apart, at the piece in which they begin.
"""

import sys
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixlens.functions.text import CODE_BLOCK, WORD
from fixlens.session import stored

# The maps are composed in Python workers; this module travels with the task by
# value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN, BRACE, CLOSE = "{code", "}", "{code}"

#: Outside a block; behind '{code', before its '}'; behind that, before '{code}'.
OUTSIDE, AWAIT_BRACE, AWAIT_CLOSE = STATES = range(3)


def _behind(text: Column, mark: str, start: Column) -> Column:
    """What follows the first ``mark`` at ``start`` or later; null without one."""
    at = F.position(F.lit(mark), text, start)
    return F.when(at > 0, F.substr(text, at + len(mark)))


def _outside(text: Column, state: int) -> Column:
    """The text from where it first stands outside a block, if it begins in ``state``; null if it never does."""
    if state == OUTSIDE:
        return text
    start = F.lit(1) if state == AWAIT_CLOSE else F.position(F.lit(BRACE), text, F.lit(1)) + 1
    return F.when(start > 1 if state == AWAIT_BRACE else F.lit(True), _behind(text, CLOSE, start))


def _open_length(rest: Column) -> Column:
    """Length of the block that text from outside a block leaves open, '{code' included; 0 without one.

    Closed blocks leave a mark behind, so that what stands around one can't form a new '{code'.
    """
    marked = F.regexp_replace(rest, CODE_BLOCK, "\0")
    at = F.instr(marked, OPEN)
    return F.when(at > 0, F.length(marked) - at + 1).otherwise(0)


def _end_state(text: Column, state: int) -> Column:
    """The state in which a piece ends that begins in ``state``."""
    rest = _outside(text, state)
    unclosed = F.substr(rest, F.length(rest) - _open_length(rest) + 1)
    behind_brace = F.contains(unclosed, F.lit(BRACE))
    opened = F.when(unclosed == "", OUTSIDE).when(behind_brace, AWAIT_CLOSE).otherwise(AWAIT_BRACE)
    still_open = F.when(F.contains(text, F.lit(BRACE)), AWAIT_CLOSE).otherwise(state)
    changes = F.contains(text, F.lit(OPEN)) | F.contains(text, F.lit(BRACE))
    return F.when(~changes, state).when(rest.isNull(), still_open).otherwise(opened).cast("int")


def _composed(maps: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    """Add ``before``: where the rows before each one of its group lead from each state.

    ``maps`` has an array ``ends`` with the end for each state. Groups are dealt to tasks and read in ``order``.
    """
    def run(batches):
        group, state = None, None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in group_cols), strict=True)
            before = []
            for key, ends in zip(keys, batch.column("ends").to_pylist(), strict=True):
                if key != group:
                    group, state = key, list(STATES)
                before.append(state)
                state = [ends[s] for s in state]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.list_(pa.int32()))], [*batch.schema.names, "before"])

    dealt = maps.repartition(*group_cols).sortWithinPartitions(*group_cols, order)
    return dealt.mapInArrow(run, maps.withColumn("before", F.col("ends")).schema)


def _start_states(pieces: DataFrame, group_cols: list[str]) -> DataFrame:
    """(``row``, ``state``): the state in which each piece begins."""
    ends = F.array(*[_end_state(F.col("text"), s) for s in STATES]).alias("ends")
    within = stored(_composed(pieces.select(*group_cols, "range", "row", ends), [*group_cols, "range"], "row"))
    last = within.groupBy(*group_cols, "range").agg(F.max_by(F.struct("before", "ends"), "row").alias("last"))
    whole = last.select(*group_cols, "range", F.transform("last.before", lambda s: F.col("last.ends")[s]).alias("ends"))
    starts = _composed(whole, group_cols, "range").select(*group_cols, "range", F.col("before")[OUTSIDE].alias("start"))
    same = reduce(lambda a, b: a & b, [F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group_cols, "range"]])
    return within.alias("w").join(starts.alias("s"), same).select("row", F.col("before")[F.col("start")].alias("state"))


def _cut(pieces: DataFrame, group_cols: list[str]) -> DataFrame:
    """Each piece's ``kept`` text, and whether the text before (``joins_before``) or after it (``joins_after``) follows directly."""
    rest = F.when(F.col("state") == OUTSIDE, F.col("text"))
    for state in (AWAIT_BRACE, AWAIT_CLOSE):
        rest = F.when(F.col("state") == state, _outside(F.col("text"), state)).otherwise(rest)
    cut = pieces.withColumn("rest", rest).withColumn("open", _open_length(F.col("rest")))
    # The last block of a group that ends inside one never closes: it stays, with all that follows.
    opened = F.max(F.when(F.col("open") > 0, F.col("row")))
    closed = F.max(F.when(F.col("rest").isNotNull() & (F.col("open") == 0), F.col("row")))
    unclosed = cut.groupBy(*group_cols).agg(opened.alias("stays_from"), closed.alias("closed")).where(
        "stays_from > coalesce(closed, -1)"
    ).drop("closed")
    cut = cut.join(unclosed, group_cols, "left")
    stays = F.coalesce(F.col("row") >= F.col("stays_from"), F.lit(False))
    size = F.length("rest") - F.col("open")
    kept = F.regexp_replace(F.substr("rest", F.lit(1), size), CODE_BLOCK, "")
    kept = F.when(~stays, kept).when(F.col("rest").isNull(), F.col("text")).otherwise(F.concat(kept, F.substr("rest", size + 1)))
    return cut.select(
        "*", kept.alias("kept"), ((F.col("state") != OUTSIDE) & F.col("rest").isNotNull()).alias("joins_before"),
        ((F.col("open") > 0) & ~stays).alias("joins_after"),
    ).where("kept is not null")


def _fused(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """(``row``, ``token``): words at the ends of pieces, with what continues them behind a block.

    A piece that is no more than a part of a word passes it on. The row of the piece where a word begins only grows, so a
    maximum finds it: within ranges first, then over the ranges before.
    """
    begins = F.when(F.col("joins_after") & ~F.col("passes"), F.col("row"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = edges.groupBy(*group_cols, "range").agg(F.max(begins).alias("last"))
    ranges = ranges.withColumn("earlier", F.max("last").over(before(Window.partitionBy(*group_cols).orderBy("range"))))
    here = F.max(begins).over(before(Window.partitionBy(*group_cols, "range").orderBy("row")))
    parts = edges.withColumn("here", here).where("joins_before and head != ''").join(
        ranges.select(*group_cols, "range", "earlier"), [*group_cols, "range"]
    ).groupBy(F.coalesce("here", "earlier").alias("row")).agg(F.array_sort(F.collect_list(F.struct("row", "head"))).alias("parts"))
    words = edges.where(begins.isNotNull()).select("row", "tail").join(parts, "row", "left")
    token = F.concat("tail", F.coalesce(F.array_join("parts.head", ""), F.lit("")))
    return words.select("row", token.alias("token")).where("token != ''")


def scan_tokens(pieces: DataFrame, group_cols, order_cols, text: str, tokenize) -> DataFrame:
    """Surviving word tokens of each group's ordered pieces (already lower-cased, not null).

    ``tokenize`` is a Column function from text to an array of words. Groups have no null in ``group_cols``. Returns
    ``group_cols``, ``order_cols``, ``_p`` (by which the tokens of a piece are ordered) and ``token``.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    names = [f"g{i}" for i in range(len(group_cols))]
    ranged = pieces.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(*group_cols, *order_cols)
    # Rows are numbered by partition, then place, which is their order; once stored, the numbers stay.
    ranged = stored(ranged.select(
        *[F.col(c).alias(n) for c, n in zip(group_cols, names, strict=True)], F.struct(*order_cols).alias("order"), F.col(text).alias("text"),
        F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row"),
    ))
    cut = stored(_cut(ranged.join(_start_states(ranged, names), "row"), names).select(
        *names, "order", "range", "row", "kept", "joins_before", "joins_after"
    ))
    head = F.when(F.col("joins_before"), F.regexp_extract("kept", rf"\A{WORD}", 0)).otherwise("")
    passes = F.col("joins_before") & F.col("joins_after") & (F.length("head") == F.length("kept"))
    tail = F.when(F.col("joins_after") & ~F.col("passes"), F.regexp_extract("kept", rf"{WORD}\z", 0)).otherwise("")
    ends = cut.withColumn("head", head).withColumn("passes", passes).withColumn("tail", tail)
    inner = F.substr("kept", F.length("head") + 1, F.length("kept") - F.length("head") - F.length("tail"))
    whole = ends.select(*names, "order", F.posexplode(tokenize(inner)).alias("_p", "token"))
    fused = _fused(ends.where("joins_before or joins_after").drop("kept"), names)
    places = cut.where("joins_after").select(*names, "order", "row")
    fused = places.join(fused, "row").select(*names, "order", F.lit(2**31 - 1).alias("_p"), "token")
    return whole.unionByName(fused).select(
        *[F.col(n).alias(c) for n, c in zip(names, group_cols, strict=True)], *[F.col("order")[c].alias(c) for c in order_cols], "_p", "token"
    )
