"""Rank documents for queries by the words they share, exactly, over a length-stratified index.

A document's score depends on its length only through its normaliser, a small whole number. The index
groups documents of equal normaliser into strata. In a stratum, each term lists its documents by falling
frequency, so the first entry of a list bounds what the term can add, and a frequency's impact is computed
once. A query visits the strata in the order of their bounds and stops when no stratum left can reach its
k-th best score.

Spark sorts the documents by normaliser into ranges. Each task holds some of the strata, or part of a
large one, and returns its k best documents for each query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixlens.llm.blocks import text_blocks, words
from fixlens.llm.common import keep

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Queries are ranked in blocks of about this many bytes, which reach every task.
QUERY_BYTES = 8 << 20

#: Postings that a task holds at a time; beyond them it ranks what it has and goes on.
SEGMENT = 2_000_000


@dataclass
class Queries:
    """Query ``i`` asks for ``terms[bounds[i]:bounds[i + 1]]``, places in ``vocabulary``, so many ``times`` each."""

    ids: list
    vocabulary: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def _counted(groups: np.ndarray, terms: np.ndarray, n_groups: int, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each group its distinct terms and how often they occur: bounds of groups, terms, counts."""
    keys, counts = np.unique(groups * n_terms + terms, return_counts=True)
    groups, terms = np.divmod(keys, max(n_terms, 1))
    return np.searchsorted(groups, np.arange(n_groups + 1)), terms, counts


def read_queries(rows: list[tuple]) -> Queries:
    """Queries of (id, text) rows; the texts of one id form one query."""
    ids = sorted({i for i, _ in rows}, key=lambda i: (i is None, i))
    place = {i: k for k, i in enumerate(ids)}
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in text_blocks(pa.array([text for _, text in rows], pa.string())):
        found = words(block, SEPARATORS)
        of_row = np.array([place[i] for i, _ in rows[block.first:block.first + len(found.ranges) - 1]], np.int64)
        hashes.append(found.hashes)
        owners.append(np.repeat(of_row, np.diff(found.ranges)))
    vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    return Queries(ids, vocabulary, *_counted(np.concatenate(owners), terms, len(ids), len(vocabulary)))


def _count_terms(vocabulary: np.ndarray) -> Callable:
    """Per document its number of terms, and the vocabulary's terms in it with their frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = words(block, SEPARATORS)
                lengths = np.diff(found.ranges)
                at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == found.hashes
                documents = np.repeat(np.arange(len(lengths)), lengths)[known]
                bounds, terms, counts = _counted(documents, at[known], len(lengths), len(vocabulary))
                bounds = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(lengths)), pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                    ],
                    ["id", "n", "terms", "counts"],
                )

    return run


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges start[i]:end[i], one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segment:
    """The strata of some documents, with postings by term, stratum and falling frequency."""

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        values, stratum = np.unique(normalisers, return_inverse=True)
        documents = np.repeat(np.arange(len(ids)), np.diff(bounds))
        strata = stratum[documents]
        order = np.lexsort((-counts, strata, terms))
        terms, strata, counts = terms[order], strata[order], counts[order].astype(np.int64)
        top = counts.max() + 1
        pairs, which = np.unique(strata * top + counts, return_inverse=True)
        of, count = np.divmod(pairs, top)
        self.ids, self.n_strata = ids, len(values)
        self.documents = documents[order]
        self.impacts = (1_000_000_000 * count // (1000 * count + 12 * values[of]))[which]
        self.starts = np.flatnonzero(np.r_[True, (np.diff(terms) != 0) | (np.diff(strata) != 0)])
        self.ends = np.r_[self.starts[1:], len(terms)]
        self.strata = strata[self.starts]
        self.lists = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents; equal scores by id."""
        first, last = self.lists[terms], self.lists[terms + 1]
        lists, weights = _ranges(first, last), np.repeat(weights, last - first)
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.strata[lists], weights * self.impacts[self.starts[lists]])
        visits = np.argsort(-bounds, kind="stable")[:np.count_nonzero(bounds)]
        turn = np.full(self.n_strata, self.n_strata)
        turn[visits] = np.arange(len(visits))
        turn = turn[self.strata[lists]]
        ids, scores = np.zeros(0, self.ids.dtype), np.zeros(0, np.int64)
        done, width = 0, 1
        while done < len(visits) and (len(ids) < k or bounds[visits[done]] >= scores[-1]):
            now = (turn >= done) & (turn < done + width)
            starts, ends = self.starts[lists[now]], self.ends[lists[now]]
            places = _ranges(starts, ends)
            # Doubles hold these sums exactly: they stay far below 2 ** 53.
            sums = np.bincount(self.documents[places], np.repeat(weights[now], ends - starts) * self.impacts[places])
            found = np.flatnonzero(sums)
            if len(found) > k:
                found = found[sums[found] >= np.partition(sums[found], -k)[-k]]
            ids, scores = np.r_[ids, self.ids[found]], np.r_[scores, sums[found].astype(np.int64)]
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            done, width = done + width, 2 * width
        return ids, scores


def _visit(queries: Queries, weights: np.ndarray, k: int) -> Callable:
    """The k best documents of each segment for each query."""

    def rank(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["terms"].combine_chunks()
        segment = Segment(
            table["id"].to_numpy(), table["m"].to_numpy(), np.asarray(lists.offsets) - lists.offsets[0].as_py(),
            np.asarray(lists.flatten()), np.asarray(table["counts"].combine_chunks().flatten()), len(queries.vocabulary),
        )
        number, ids, scores = [], [], []
        for i, (a, b) in enumerate(zip(queries.bounds[:-1], queries.bounds[1:])):
            found = segment.best(queries.terms[a:b], weights[a:b], k)
            number.append(np.full(len(found[0]), i, np.int32))
            ids.append(found[0])
            scores.append(found[1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (number, ids, scores)], ["query", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column("terms").flatten())
            if size >= SEGMENT:
                yield rank(held)
                held, size = [], 0
        if held:
            yield rank(held)

    return run


def _rank_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    counted = docs.mapInArrow(_count_terms(queries.vocabulary), "id long, n long, terms array<int>, counts array<int>")
    counted = keep(counted.where("n > 0"), "search-terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    normaliser = F.expr(f"75L + (25L * n * {n_docs}L) div {max(n_terms, 1)}L").alias("m")
    strata = counted.where("id is not null and size(terms) > 0").select("id", normaliser, "terms", "counts")
    strata = strata.repartitionByRange("m", F.xxhash64("id")).sortWithinPartitions("m")
    return strata.mapInArrow(_visit(queries, rarity[queries.terms] * queries.times, k), "query int, id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` (from 1), the document's id (a whole number) and ``score``.

    Equal scores are ordered by document id. Documents that share no telling term with a query aren't ranked for it,
    so a query may have fewer rows, or none. Terms ignore the case of A-Z. Null texts have no terms. Documents
    without an id count in the statistics and aren't ranked; those that share an id are ranked one by one.
    Query rows that repeat count once, and different texts under one query id form one query.

    Queries are taken in blocks of bounded size, each with its own pass over the texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).where("text is not null").distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    names = {"query_id": query_id_col, "id": id_col}
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        block_queries = read_queries([tuple(r) for r in rows])
        if not len(block_queries.vocabulary):
            continue
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(block_queries.ids)), f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}"
        )
        best = _rank_block(texts, block_queries, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(ids), "query")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = texts.where("false").select(F.lit(None).cast(asked.schema["query_id"].dataType).alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    return found.select(F.col("query_id").alias(names["query_id"]), "rank", F.col("id").alias(names["id"]), "score")
