"""Find documents that hold test questions, also with other numbers, names or units.

Template canonicalisation. Numbers, names and units become typed placeholders, so
"Ann has 3 km to go" and "Bob has 7 miles to go" are one template. Names are known by their capitals, which a
copy can lack, so windows of the plain words, and with placeholders for numbers and units only, count as well. Windows
are joined by their hashes. Where they match, the values in the placeholders are compared
slot by slot. Windows with the question's own values always count. Where values differ and few other words speak for the
question, each new value must stand wherever the old one stood.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.blocks import Block, shingles, text_blocks, words

#: Words that count as a unit after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams lb lbs pound pounds oz ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years percent cent cents dollar dollars euro euros mph kmh degrees"
).split()

#: Bits of the filter of window hashes; it has this size for any number of questions.
FILTER_BITS = 20

_CODE = np.arange(256)
_DIGIT = (_CODE >= 48) & (_CODE < 58)
_CAPITAL = (_CODE >= 65) & (_CODE < 91)
_BETWEEN = ~(_DIGIT | _CAPITAL | ((_CODE >= 97) & (_CODE < 123)) | (_CODE >= 128))
_SPACE = _CODE == 32
_NUMBER, _NAME, _UNIT = np.array([1, 2, 3], np.uint64)

_WINDOWS = "row {id}, window long, at int, slots array<long>"


def _of_units() -> np.ndarray:
    text = " ".join(UNITS).encode()
    return words(Block(0, np.frombuffer(text, np.uint8), np.array([0, len(text)])), _BETWEEN).hashes


def forms(block: Block, lowered: Block) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the lower-cased words of a block; the words with placeholders for numbers and units, and for names
    too; and the range of words of each text. ``lowered`` is the block in lower case, which has the same words.

    A number is a word of digits, a unit follows one, and a name begins with a capital within a
    sentence, that is after a word and one space, and isn't all capitals.
    """
    w, plain = words(block, _BETWEEN), words(lowered, _BETWEEN).hashes
    if not len(w.start):
        return plain, [plain, plain], w.ranges
    count = lambda kind: np.concatenate(([0], np.cumsum(kind[block.data])))
    digits, capitals = count(_DIGIT), count(_CAPITAL)
    number = digits[w.end] - digits[w.start] == w.end - w.start
    first = np.zeros(len(w.start), bool)
    first[w.ranges[:-1][np.diff(w.ranges) > 0]] = True
    before = np.concatenate(([False], number[:-1])) & ~first
    joined = ~first & (w.start - np.concatenate(([0], w.end[:-1])) == 1) & _SPACE[block.data[np.maximum(w.start, 1) - 1]]
    name = joined & _CAPITAL[block.data[w.start]] & (capitals[w.end] - capitals[w.start] < np.maximum(w.end - w.start, 2))
    unit = before & np.isin(plain, _of_units())
    measured = np.select([number, unit], [_NUMBER, _UNIT], plain)
    return plain, [measured, np.where(name & ~number & ~unit, _NAME, measured)], w.ranges


def _windows(texts: DataFrame, sizes: list[int], wanted: np.ndarray | None = None, asked: int = 0) -> DataFrame:
    """Windows of (row, text) rows of each size and in each form that differs.

    With ``wanted``, only those whose low hash bits it has. Without, those that speak for a question: all of ``asked`` words
    but the first, or the question itself if it has fewer than two such windows side by side.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lowered = pc.utf8_lower(batch.column(1).slice(block.first, len(block.bounds) - 1))
                plain, templates, ranges = forms(block, next(text_blocks(lowered, lowered.nbytes + 1)))
                for size in sizes:
                    if len(plain) < size:
                        continue
                    start = np.arange(len(plain) - size + 1)
                    text = np.searchsorted(ranges, start, "right") - 1
                    first, end = ranges[text], ranges[text + 1]
                    whole = start + size <= end
                    if wanted is None:
                        short = end - first < 2 * asked
                        whole &= np.where(short, end - first == size, (start > first) & (size == asked))
                    before = None
                    for hashes in (plain, *templates):
                        windows = shingles(hashes, size)
                        keep = whole if before is None else whole & (windows != before)
                        before = windows
                        if wanted is not None:
                            keep = keep & wanted[windows & np.uint64((1 << FILTER_BITS) - 1)]
                        at = np.flatnonzero(keep)
                        values = np.where(hashes != plain, plain, np.uint64(0))
                        slots = values[at[:, None] + np.arange(size)].view(np.int64).ravel()
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(block.first + text[at])), pa.array(windows[at].view(np.int64)),
                            pa.array((at - first[at]).astype(np.int32)),
                            pa.ListArray.from_arrays(np.arange(0, len(slots) + 1, size, dtype=np.int32), pa.array(slots)),
                        ], ["row", "window", "at", "slots"])

    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(run, _WINDOWS.format(id=texts.schema["row"].dataType.simpleString()))


def find_leaks(
    docs: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    question_id: str = "item_id", question_text: str = "text", size: int = 6, percent: int = 50,
    in_a_row: int = 25,
) -> DataFrame:
    """Pairs of a document and a question it holds.

    A document holds a question if at least ``percent`` of the question's windows of ``size`` words stand in
    it, as plain words in any case or as a template. A window of which more than half are placeholders, some with other values, counts only if no value in it became
    several ones at that place of the document. Returns the two ids, ``matched`` and ``windows`` (of the question) and
    ``changed`` (pairs of an old and another new value, at the place with most windows).

    A document that holds ``in_a_row`` consecutive windows at one place is reported for a question of any length.

    A question's first word can be a name in one text and the start of a sentence in another, so
    windows begin at the second. A question of fewer than twice ``size`` words is found only as a whole, its first word included, and
    with other values only if four of its words and half of them aren't placeholders. A single word is no question. Null texts are empty; rows without
    an id and repeated rows aren't reported apart. Other columns are ignored.
    """
    asked = questions.where(F.col(question_id).isNotNull()).select(F.col(question_id).alias("row"), F.col(question_text).alias("text"))
    plain = F.size(F.filter("slots", lambda s: s == 0))
    asked = _windows(asked, list(range(2, 2 * size)), asked=size).where(
        (F.col("at") > 0) | (plain == F.size("slots")) | ((plain >= 4) & (2 * plain >= F.size("slots")))
    )
    asked = asked.toDF("question", "window", "q_at", "q_slots")
    sizes = sorted(row["n"] for row in asked.select(F.size("q_slots").alias("n")).distinct().collect())
    wanted = np.zeros(1 << FILTER_BITS, bool)
    for row in asked.select(F.col("window").bitwiseAND((1 << FILTER_BITS) - 1).alias("bits")).distinct().collect():
        wanted[row["bits"]] = True
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    met = _windows(texts, sizes, wanted).join(asked, "window")
    # Windows that lie at the same distance in both texts belong to one place of the document.
    pairs = F.filter(F.arrays_zip("q_slots", "slots"), lambda v: v["q_slots"] != 0)
    places = met.groupBy("row", "question", (F.col("at") - F.col("q_at")).alias("shift")).agg(
        F.collect_set(F.struct("q_at", F.size("q_slots").alias("words"), pairs.alias("values"))).alias("met")
    )
    other = lambda v: v["q_slots"] != v["slots"]
    changed = F.filter("met", lambda w: F.exists(w["values"], other))
    places = places.withColumn("values", F.array_distinct(F.flatten(F.transform(changed, lambda w: w["values"]))))
    torn = F.filter("values", lambda v: F.exists("values", lambda o: (o["q_slots"] == v["q_slots"]) & (o["slots"] != v["slots"])))
    places = places.withColumn("torn", F.transform(torn, lambda v: v["q_slots"]))
    counts = lambda w: (F.size(w["values"]) * 2 <= w["words"]) | ~F.exists(w["values"], other) | ~F.exists(
        w["values"], lambda v: F.array_contains("torn", v["q_slots"]))
    places = places.select(
        "row", "question", F.array_sort(F.array_distinct(F.transform(F.filter("met", counts), lambda w: w["q_at"]))).alias("found"),
        F.size(F.filter("values", other)).cast("long").alias("changed"),
    )
    ahead = F.arrays_zip(F.col("found").alias("at"), F.slice("found", in_a_row, F.greatest(F.size("found"), F.lit(1))).alias("last"))
    long = F.coalesce(F.exists(ahead, lambda w: w["last"] - w["at"] == in_a_row - 1), F.lit(False))
    found = places.groupBy("row", "question").agg(
        F.bool_or(long).alias("long"),
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).cast("long").alias("matched"),
        F.max_by("changed", F.struct(F.size("found"), -F.col("changed"))).alias("changed"),
    )
    lengths = asked.groupBy("question").agg(F.countDistinct("q_at").alias("windows"))
    return found.join(lengths, "question").where(F.col("long") | (F.col("matched") * 100 >= F.col("windows") * percent)).select(
        F.col("row").alias(id_col), F.col("question").alias(question_id), "matched", "windows", "changed"
    )
