"""Find and remove long byte strings that occur earlier in the corpus.

A sparse suffix array, spread over buckets. A suffix for every byte would move many times the
corpus, so suffixes start at anchors only: each window of ``length`` bytes picks the least hash
among its k-grams, and the picked places, one in about 35 bytes, are anchors. Equal windows pick
the same anchor at the same place within them. Windows in a row that pick one anchor are a run.

1. Splitters sampled from the corpus deal the suffixes to buckets by their leading text. Each bucket is
   sorted by text with a multikey quicksort. Neighbours that are equal, also before the anchor, are
   copies: all windows of the later run are repeats.
2. Other neighbours share some of their text. A window can only repeat if the shared part reaches its end. The
   windows for which it does are compared one by one. The first and the last suffix of a bucket may share any
   length with the next bucket, so all their windows are compared.

A task sends only the first copy of a text that it sees. So a passage that most documents hold
makes few rows, and no bucket grows with it. Splitters are as long as suffixes and also tell apart what stands before
the anchor, so suffixes that begin alike spread over buckets too.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.blocks import LETTERS, Block, prefix_sums, slice_hashes, text_blocks
from fixlens.llm.common import keep

#: Text that a task looks at together, in bytes, and runs that it sorts together.
BLOCK_BYTES, TASK_RUNS = 1 << 18, 1 << 17

#: Of each bucket's text, so many bytes are looked at for splitters, and one in so many of their suffixes is taken.
SAMPLED_BYTES, SAMPLED_RUNS = 1 << 15, 16


def run_type(words: int) -> np.dtype:
    """``windows`` windows that start at ``at``, with their anchor ``before`` bytes further on. known: they repeat earlier text.

    ``key`` is what runs are sorted by: the text from the anchor on in words of 8 bytes, then a hash of the whole run.
    """
    return np.dtype([("key", "<u8", (words,)), ("id", "<i8"), ("at", "<i4"), ("windows", "<i4"), ("before", "<i4"), ("known", "?")])


def _gram(length: int) -> int:
    return max(1, length * 9 // 25)


def _suffix_words(length: int) -> int:
    """Words of text from an anchor on: its k-gram and the 16 bytes or more behind it."""
    return -(-min(length, _gram(length) + 16) // 8)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """least[i] = min(x[i:i + width])."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def anchored_runs(block: Block, ids: np.ndarray, length: int) -> np.ndarray:
    """The windows of a block's texts, in runs that share an anchor."""
    gram = _gram(length)
    n = len(block.data)
    if n < length:
        return np.zeros(0, run_type(_suffix_words(length) + 1))
    sums = prefix_sums(LETTERS[block.data])
    begin = np.arange(n - gram + 1)
    grams = slice_hashes(sums, begin, begin + gram)
    anchor = _sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64), length - gram + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    across = np.zeros(n + 1, np.int32)  # windows that would cross the end of a text
    np.add.at(across, np.maximum(block.bounds[:-1], block.bounds[1:] - length + 1), 1)
    np.add.at(across, block.bounds[1:], -1)
    whole = np.cumsum(across)[:len(anchor)] == 0
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    start, end = start[whole[start]], end[whole[start]]
    row = np.searchsorted(block.bounds, start, "right") - 1
    runs = np.zeros(len(start), run_type(_suffix_words(length) + 1))
    runs["key"][:, :-1] = _texts(block.data, anchor[start], end + length - 1, _suffix_words(length))
    runs["key"][:, -1] = slice_hashes(sums, start, end + length - 1)
    runs["id"], runs["at"], runs["windows"], runs["before"] = ids[row], start - block.bounds[row], end - start, anchor[start] - start
    return runs


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray, words: int) -> np.ndarray:
    """The slices start[i]:end[i] as numbers that sort like the text, filled up with zeros."""
    at = start[:, None] + np.arange(8 * words)
    text = np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
    return text.view(">u8").astype(np.uint64)


def single_windows(text: np.ndarray, doc: int, runs: list[dict], length: int) -> np.ndarray:
    """Each window of the given runs of one text as a run of its own."""
    at = np.concatenate([np.arange(r["start"], r["end"]) for r in runs])
    out = np.zeros(len(at), run_type(1))
    out["key"][:, 0] = slice_hashes(prefix_sums(LETTERS[text]), at, at + length)
    out["id"], out["at"], out["windows"] = doc, at, 1
    return out


def sort_by_text(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by key and, where keys are equal, by place; also tell which are the first of their key.

    A multikey quicksort: runs are sorted by one word, and only those that are still tied by the next.
    """
    keys = runs["key"]
    order = np.argsort(keys[:, 0], kind="stable")
    new = np.ones(len(runs), bool)
    new[1:] = keys[order[1:], 0] != keys[order[:-1], 0]
    for depth in range(1, keys.shape[1] + 1):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows, group = order[at], np.cumsum(new)[at]
        if depth == keys.shape[1]:
            order[at] = rows[np.lexsort((runs["at"][rows], runs["id"][rows], group))]
        else:
            word = keys[rows, depth]
            by_word = np.lexsort((word, group))
            order[at], word = rows[by_word], word[by_word]
            new[at[1:]] |= word[1:] != word[:-1]
    return runs[order], new


def marked_copies(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs, with ``known`` set for later copies, and which are the first of their key."""
    runs, new = sort_by_text(runs)
    if len(runs):
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        runs["known"] = (runs["id"] != runs["id"][first]) | (runs["at"] != runs["at"][first])
    return runs, new


def shared_windows(runs: np.ndarray, length: int) -> np.ndarray:
    """Of sorted runs with different keys, the windows that end within the text shared with a neighbour.

    Neighbours whose words are all equal may share all of it.
    """
    words = runs["key"].shape[1] - 1
    if not words or not len(runs):
        return runs[:0]
    differ = runs["key"][1:, :-1] ^ runs["key"][:-1, :-1]
    word = (differ != 0).argmax(axis=1)
    differ = differ[np.arange(len(differ)), word]
    same = 8 * word + (differ[:, None] < np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)).sum(axis=1)
    same = np.concatenate(([length], np.where(differ == 0, length, same), [length]))
    shared = np.maximum(same[1:], same[:-1])
    runs["windows"] = np.minimum(runs["windows"], runs["before"] + shared - length + 1)
    return runs[runs["windows"] > 0]


def _merged(runs: np.ndarray) -> np.ndarray:
    """Known runs of a document that follow each other, as one."""
    runs = runs[np.lexsort((runs["at"], runs["id"]))]
    if len(runs) < 2:
        return runs
    end = runs["at"] + runs["windows"]
    apart = np.concatenate(([True], (runs["id"][1:] != runs["id"][:-1]) | (runs["at"][1:] > end[:-1])))
    first = np.flatnonzero(apart)
    out = runs[first]
    out["windows"] = np.maximum.reduceat(end, first) - out["at"]
    return out


def _bytes(keys: np.ndarray) -> np.ndarray:
    """Keys as byte strings, for comparison as a whole."""
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * keys.shape[1]}")[:, 0]


def _packed(runs: np.ndarray) -> bytes:
    """Runs field by field, so that like bytes of sorted keys stand together and compress well."""
    fields = [np.ascontiguousarray(runs["key"].astype(">u8").view(np.uint8).T), *(runs[name] for name in runs.dtype.names[1:])]
    return pa.compress(b"".join(f.tobytes() for f in fields), "zstd", asbytes=True)


def _unpacked(data: pa.Buffer, n: int, kind: np.dtype) -> np.ndarray:
    data, runs = pa.decompress(data, n * kind.itemsize, "zstd"), np.zeros(n, kind)
    size = 8 * kind["key"].shape[0]
    runs["key"] = np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size).reshape(size, n).T).view(">u8")
    at = n * size
    for name in kind.names[1:]:
        runs[name] = np.frombuffer(data, kind[name], n, at)
        at += n * kind[name].itemsize
    return runs


def _dealt(runs: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """Runs by bucket; of a text that this task has seen more than once, the first copy and the places of the others."""
    runs, _ = marked_copies(runs)
    known = _merged(runs[runs["known"]])
    known["key"] = 0
    runs = runs[~runs["known"]]
    cut = np.concatenate(([0], np.searchsorted(_bytes(runs["key"]), splitters), [len(runs)]))
    buckets = len(cut) - 1
    to = known["id"] % buckets
    known = known[np.argsort(to, kind="stable")]
    cut_known = np.searchsorted(np.sort(to), np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cut) + np.diff(cut_known))
    parts = [np.concatenate((runs[cut[i]:cut[i + 1]], known[cut_known[i]:cut_known[i + 1]])) for i in full]
    return pa.RecordBatch.from_arrays([
        pa.array(full.astype(np.int32)), pa.array([len(p) for p in parts], pa.int32()),
        pa.array([_packed(p) for p in parts], pa.binary()),
    ], ["bucket", "n", "runs"])


_DEALT = "bucket int, n int, runs binary"


def _places(dealt: DataFrame, length: int, buckets: int, words: int) -> DataFrame:
    """(id, start, end, open): byte ranges that repeat earlier text, and open runs of window starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, parts = run_type(words), {}
        for batch in batches:
            for bucket, n, packed in zip(*batch.columns, strict=True):
                parts.setdefault(bucket.as_py(), []).append((n.as_py(), packed.as_py()))
        while parts:
            yield compared(np.concatenate([_unpacked(packed, n, kind) for n, packed in parts.popitem()[1]]))

    def compared(runs: np.ndarray) -> pa.RecordBatch:
        known = runs[runs["known"]]
        runs, new = marked_copies(runs[~runs["known"]])
        known, unclear = _merged(np.concatenate((known, runs[runs["known"]]))), shared_windows(runs[new], length)
        start = np.concatenate((known["at"], unclear["at"]))
        end = np.concatenate((known["at"] + known["windows"] + length - 1, unclear["at"] + unclear["windows"]))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((known["id"], unclear["id"]))), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
            pa.array(np.arange(len(start)) >= len(known)),
        ], ["id", "start", "end", "open"])

    return dealt.repartition(buckets, "bucket").mapInArrow(run, "id long, start int, end int, open boolean")


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("places"))


def _runs(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """Runs of a batch of (id, text)."""
    ids = batch.column(0).to_numpy()
    for block in text_blocks(batch.column(1), BLOCK_BYTES):
        yield anchored_runs(block, ids[block.first:block.first + len(block.bounds) - 1], length)


def _open_windows(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """Single windows of a batch of (id, text, places)."""
    for block in text_blocks(batch.column(1), 1):
        yield single_windows(block.data, batch.column(0)[block.first].as_py(), batch.column(2)[block.first].as_py(), length)


def _dealt_runs(docs: DataFrame, runs_of, length: int, splitters: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for runs in runs_of(batch, length):
                held.append(runs)
                size += len(runs)
                if size > TASK_RUNS:
                    yield _dealt(np.concatenate(held), splitters)
                    held, size = [], 0
        if size:
            yield _dealt(np.concatenate(held), splitters)

    return docs.mapInArrow(run, _DEALT)


def _splitters(docs: DataFrame, length: int, buckets: int, total: int) -> np.ndarray:
    """Keys that cut a sample of all suffixes into ``buckets`` equal parts. The sample only balances the buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_bytes(runs["key"][::SAMPLED_RUNS]) for runs in _runs(batch, length) if len(runs)]
            yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys], pa.binary())], ["keys"])

    sample = docs.sample(min(1.0, SAMPLED_BYTES * buckets / max(total, 1)), seed=1).mapInArrow(run, "keys binary")
    keys = np.sort(np.frombuffer(b"".join(bytes(r.keys) for r in sample.collect()), f"S{8 * _suffix_words(length) + 8}"))
    return np.unique(keys[np.arange(1, buckets) * len(keys) // buckets]) if len(keys) else keys


def _without(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            removed, kept = [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                data, at, spans, rest = (text.as_py() or "").encode(), 0, [], []
                for p in sorted(places.as_py() or [], key=lambda p: p["start"]):
                    if spans and p["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], p["end"])
                    else:
                        spans.append(dict(p))
                for s in spans:
                    rest.append(data[at:s["start"]])
                    at = s["end"]
                removed.append(spans)
                kept.append(b"".join([*rest, data[at:]]))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans, pa.array(kept, pa.binary())], ["id", "removed", "kept"])

    return docs.mapInArrow(run, "id long, removed array<struct<start int, end int>>, kept binary")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document of a smaller id, or before in the same one; the two may
    overlap. Strings are compared as they stand in the input, within documents, as UTF-8.
    Returns id, ``removed`` (maximal byte ranges, end exclusive) and ``kept`` (the other bytes).

    A null text is empty. A row without an id is kept whole and takes no part. Rows that repeat an id
    with its text are one document, and each gets the same result. Ids are whole numbers. Other columns of ``docs`` are ignored.

    A task sorts the suffixes of ``bucket_bytes`` of text, in about 16 times that memory. About 8 kB of
    sampled text a bucket reach the driver, so give a corpus of many terabytes larger buckets.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = docs.where(F.col("id").isNotNull())
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // bucket_bytes)
    suffixes = _dealt_runs(named, _runs, length, _splitters(named, length, buckets, total))
    places = keep(_places(suffixes, length, buckets, _suffix_words(length) + 1), "repeat-suffixes")
    unclear = named.join(_by_document(places.where("open")), "id").select("id", "text", "places")
    even = _bytes((np.arange(1, buckets) * (2.0**64 / buckets)).astype(np.uint64)[:, None])
    single = keep(_places(_dealt_runs(unclear, _open_windows, length, even), length, buckets, 1), "repeat-windows")
    found = _by_document(places.where("not open").union(single))
    out = _without(docs.join(found, "id", "left").select("id", "text", "places"))
    return out.withColumnRenamed("id", id_col)
