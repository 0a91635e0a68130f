"""Join documents whose sets of word n-grams overlap by a given Jaccard similarity.

Token-combination prefixes. The tokens of a document are the hashes of its distinct
word n-grams, in one order for all documents: long n-grams, which are rare, first.
If two documents are similar enough, they share a token of the prefix of either. Each
token by which the prefixes are extended is one more that they share.

* A *rare* prefix token, one that few different documents have, is indexed by itself,
  and the documents below it are compared.
* A *frequent* one comes from a passage or template that many documents hold; comparing
  them all would take a time that is quadratic in their number. A document with more
  such tokens than its prefix was extended by has its tokens dealt into classes, and each class
  is indexed as one combination of k tokens. Two similar documents differ in so
  few tokens that one combination at least is equal in both.

If all prefix tokens that two similar documents share are frequent, these are more than the prefixes
were extended by, so both have combinations and no link is lost. Candidates are verified on their whole sets.

Thousands of near copies can share a combination. They are compared with one of them
only, the lead. What is similar to the lead is connected. The documents below a lead are a family, and the tokens
that most of them hold are its center. A document far from the center can only be similar to one that
differs from the center in the same tokens; so the rarest of these differences are indexed, and documents that share one are
compared. What many of a family have in common, such as a passage or an edit of the lead, makes no pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixlens.llm.blocks import mix, shingles, text_blocks, words
from fixlens.llm.common import keep, keep_until
from fixlens.operators.graph import connected_components

#: A token is frequent if more documents than this have it in their prefix.
RARE = 8

#: Sizes within one level share their number of token classes.
_LEVELS = np.unique((1.25 ** np.arange(160)).astype(np.int64))

#: Prefixes are extended by one token for so many of a set.
_EXTENDED = 10

#: So many members of a family, at most, decide on its center.
_ASKED = 64

_FEATURES = "id {id}, n long, content long, prefix array<long>"


def token_set(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct tokens of one text: 8 bits for the n-gram's length, longest first, and 56 of its hash."""
    if not len(hashes):
        return hashes
    grams = shingles(hashes, size)
    last = len(hashes) - len(grams)
    length = np.minimum(end[last:] - start[:len(start) - last], 255).astype(np.uint64)
    return np.unique(((np.uint64(255) - length) << np.uint64(56)) | (grams >> np.uint64(8)))


def _overlap(n: int, percent: int) -> int:
    """Fewest tokens that a set of n shares with a similar one."""
    return -(-percent * n // 100)


def combinations(tokens: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each of the first token classes, at each size level that a similar set may have.

    At a level, similar sets differ in ``differ`` tokens at most. These lie in as
    many classes at most, so of ``differ + 1`` classes one holds the same tokens in both.
    """
    n = len(tokens)
    low = int(np.searchsorted(_LEVELS, n, "right")) - 1
    high = int(np.searchsorted(_LEVELS, 100 * n // percent, "right")) - 1
    mixed, out = mix(tokens), []
    for level in range(low, high + 1):
        largest = int(_LEVELS[level + 1]) - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        classes = differ + 2 + differ // 8
        which = (mixed >> np.uint64(32)) % np.uint64(classes)
        order = np.argsort(which, kind="stable")
        which = which[order]
        first = np.flatnonzero(np.concatenate(([True], which[1:] != which[:-1])))
        sums = np.add.reduceat(mix(mixed[order] + np.uint64(level)), first)
        found = mix(sums + mix(which[first] * np.uint64(256) + np.uint64(level)))[:differ + 1]
        out.append(found)
        if len(found) <= differ:  # too few classes: such sets of a level meet here
            out.append(mix(np.array([level], np.uint64)))
    return np.concatenate(out)


def prefix(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The first tokens, one of which any similar set shares, and those by which they are extended."""
    n = len(tokens)
    return tokens[:n - _overlap(n, percent) + 1 + n // _EXTENDED] if n else tokens


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(ends, values)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for block in text_blocks(batch.column(1)):
        w = words(block)
        for a, b in zip(w.ranges[:-1], w.ranges[1:], strict=True):
            yield token_set(w.hashes[a:b], w.start[a:b], w.end[a:b], size)


def _content(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens ^ np.uint64(len(tokens))).sum(keepdims=True)).view(np.int64)[0])


def _features(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = list(_sets(batch, size))
                n = np.array([len(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(n), pa.array([_content(s) if len(s) else None for s in sets], pa.int64()),
                    _lists([prefix(s, percent) for s in sets]),
                ], ["id", "n", "content", "prefix"])

    return docs.mapInArrow(run, _FEATURES.format(id=docs.schema["id"].dataType.simpleString()))


def _combined(sets: DataFrame, percent: int) -> DataFrame:
    """(content, n, keys): the combinations of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                tokens = [np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(t) for t in tokens], pa.int64()), _lists([combinations(t, percent) for t in tokens])],
                    ["content", "n", "keys"],
                )

    return sets.mapInArrow(run, "content long, n long, keys array<long>")


def _members(index: DataFrame) -> DataFrame:
    """Index rows (key, content, n) whose key has two different contents at least, with the key's number of ``rows``.

    The rows are dealt by key once: the count and the join read the same columns, so they share the shuffle.
    """
    index = index.repartition("key")
    shared = index.groupBy("key").agg(
        F.min(F.struct("content", "n")).alias("first"), F.max(F.struct("content", "n")).alias("last"), F.count(F.lit(1)).alias("rows")
    ).where("first != last").drop("first", "last")
    return index.join(shared, "key").distinct()


def _leads(combined: DataFrame) -> DataFrame:
    """Pairs (src, dst) of each content and the leads of its combinations.

    The lead is the content whose combinations most others share, so that of a family of near
    copies, one with few changes leads all combinations.
    """
    shares = combined.groupBy("content").agg(F.sum("rows").alias("shares"))
    rated = combined.select("key", "content").join(shares, "content")
    leads = rated.groupBy("key").agg(F.max(F.struct("shares", "content"))["content"].alias("dst"))
    return combined.select("key", F.col("content").alias("src")).join(leads, "key").where("src != dst").select("src", "dst").distinct()


def _near(a: str, b: str, percent: int) -> Column:
    """Sets of these sizes can be similar."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _most_apart(n: int, percent: int) -> int:
    """In how many tokens a set of n and a similar one differ at most."""
    return (n + 100 * n // percent) * (100 - percent) // (100 + percent)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) of contents, and whether they are ``similar``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.bool_())], ["src", "dst", "similar"])

    both = pairs.join(sets.toDF("src", "x"), "src").join(sets.toDF("dst", "y"), "dst")
    return both.select("src", "dst", "x", "y").mapInArrow(run, "src long, dst long, similar boolean")


def _centers(families: DataFrame, sets: DataFrame) -> DataFrame:
    """(lead, known, held, asked): the tokens that some of a family hold, and how many of those asked.

    A bounded number of members is asked. The answers decide only how few pairs are left to compare, not which links are found.
    """
    def count(members: pa.Table) -> pa.Table:
        known, held = np.unique(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in members["tokens"]]), return_counts=True)
        some = (held > 1) | (2 * held > len(members))
        return pa.table({
            "lead": members["lead"][:1], "known": pa.array([known[some].tobytes()], pa.binary()),
            "held": pa.array([held[some].astype(np.uint8).tobytes()], pa.binary()), "asked": pa.array([len(members)], pa.int64()),
        })

    some = families.groupBy("lead", F.pmod("content", F.lit(_ASKED)).alias("cell")).agg(F.min("content").alias("content"))
    asked = some.join(sets, "content").select("lead", "tokens")
    return asked.groupBy("lead").applyInArrow(count, "lead long, known binary, held binary, asked long")


def from_center(tokens: np.ndarray, known: np.ndarray, held: np.ndarray, asked: int) -> np.ndarray:
    """The tokens in which a set differs from the center of its family, those first in which few others do.

    Among equally rare ones, those that only the set has come before those that it lacks.
    """
    center = 2 * held.astype(np.int64) > asked
    others = np.where(center, asked - held.astype(np.int64), held)
    own, lacks = np.setdiff1d(tokens, known[center], assume_unique=True), np.isin(known, tokens, assume_unique=True, invert=True) & center
    at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
    often = np.where(known[at] == own, others[at], 0) if len(known) else np.zeros(len(own), np.int64)
    order = np.argsort(np.maximum(np.concatenate((often, others[lacks])), 1), kind="stable")
    return np.concatenate((own, known[lacks]))[order]


def _differences(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members (lead, content, n) of families, in how many tokens they differ from the center (``apart``), and the first of
    these. No similar set that differs from the center in the same tokens can miss all of them.

    ``excess`` tells how far from the center a member is, for its size. Two members whose sum isn't above 0 are similar.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, apart, first = [], [], []
            for x, known, held, asked in zip(*batch.columns[2:], strict=True):
                x, known = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, known))
                tokens = from_center(x, known, np.frombuffer(held.as_buffer(), np.uint8), asked.as_py())
                n.append(len(x))
                apart.append(len(tokens))
                first.append(tokens[:_most_apart(len(x), percent) + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(apart, pa.int64()), _lists(first)],
                ["lead", "content", "n", "apart", "tokens"],
            )

    both = families.join(sets, "content").join(_centers(families, sets), "lead").select("lead", "content", "tokens", "known", "held", "asked")
    found = both.mapInArrow(run, "lead long, content long, n long, apart long, tokens array<long>")
    return found.withColumn("excess", F.col("apart") * (100 + percent) - F.col("n") * (100 - percent))


def _token_sets(docs: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """(content, set) of the needed contents; ``needed`` names a document of each by its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                sets = [s for s in _sets(whole.slice(at, 1000), size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_content(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["content", "tokens"],
                )

    return docs.join(needed, "id", "left_semi").mapInArrow(run, "content long, tokens binary").dropDuplicates(["content"])


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that links of at least ``percent`` Jaccard similarity connect.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    document's set holds its distinct n-grams of ``size`` words; with fewer words, all of
    them as one. Returns for each row its id, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id that links reach, its own included).

    A null or empty text has an empty set and links with nothing. A row without an id links
    with nothing either and has no component. Repeated rows are equal texts, so they share a component.
    Other columns of ``docs`` are ignored. Tokens are 56-bit hashes, sets are told apart by 64-bit ones.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.when(F.col(id_col).isNotNull(), F.col(text_col)).alias("text"))
    prefixes, drop_prefixes = keep_until(_features(docs, size, percent), "ngram-prefixes")
    features = keep(prefixes.drop("prefix"), "ngram-features")
    some = features.where("n > 0")
    singles, drop_singles = keep_until(_members(prefixes.select(F.explode("prefix").alias("key"), "content", "n")), "ngram-tokens")
    drop_prefixes()
    rare = singles.where(F.col("rows") <= RARE).select("key", "content", "n")
    ids = some.groupBy("content").agg(F.min("id").alias("id"))
    # The smallest similar set has percent of n tokens, and its prefix is the one extended least.
    least = F.floor(F.ceil(F.col("n") * percent / 100) / _EXTENDED)
    frequent = singles.where(F.col("rows") > RARE).groupBy("content", "n").count().where(F.col("count") > least)
    chosen = ids.join(frequent, "content", "left_semi").select("id")
    extended, drop_extended = keep_until(_combined(_token_sets(docs, chosen, size), percent), "ngram-extended")
    combined, drop_combined = keep_until(_members(extended.select(F.explode("keys").alias("key"), "content", "n")), "ngram-combinations")
    drop_extended()
    to_lead = keep(_leads(combined), "ngram-leads")
    drop_combined()

    left, right = (rare.toDF("key", f"content_{s}", f"n_{s}") for s in "ab")
    pairs = left.join(right, "key").where("content_a < content_b").where(_near("n_a", "n_b", percent))
    pairs = keep(pairs.select(F.col("content_b").alias("src"), F.col("content_a").alias("dst")).union(to_lead).distinct(), "ngram-first-pairs")
    drop_singles()

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        needed = ids.join(pairs.select(F.explode(F.array("src", "dst")).alias("content")).distinct(), "content", "left_semi")
        return keep(_compared(pairs, _token_sets(docs, needed.select("id"), size), percent), name)

    def connect(links: DataFrame) -> DataFrame:
        nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        return keep(connected_components(nodes, links).select("node", "group_key"), "ngram-labels")

    # Of a lead and one other, all is known once they are compared.
    several = to_lead.groupBy("dst").count().where("count > 1").select(F.col("dst").alias("lead"))
    below = to_lead.select(F.col("dst").alias("lead"), F.col("src").alias("content")).join(several, "lead", "left_semi")
    families = below.union(several.select("lead", F.col("lead").alias("content")))
    members = ids.join(families, "content", "left_semi").select("id")
    sets, drop_sets = keep_until(_token_sets(docs, members, size), "ngram-sets")
    differences = keep(_differences(families, sets, percent), "ngram-differences")
    drop_sets()

    links = compare(pairs, "ngram-first").where("similar").select("src", "dst").union(_around_the_center(differences))
    further = compare(keep(_past_the_center(differences, connect(links), percent), "ngram-second-pairs"), "ngram-second")
    return _components(features, ids, connect(links.union(further.where("similar").select("src", "dst"))), id_col)


def _around_the_center(differences: DataFrame) -> DataFrame:
    """Links (src, dst) to the member nearest to each center, of all that are similar to it by their distances alone.

    Two members that are similar by their distances are both linked with it.
    """
    nearest = differences.groupBy("lead").agg(F.min(F.struct("excess", "content")).alias("nearest"))
    found = differences.join(nearest, "lead").where("content != nearest.content AND excess + nearest.excess <= 0")
    return found.select(F.col("content").alias("src"), F.col("nearest.content").alias("dst"))


def _past_the_center(differences: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of one family that may be similar though no link connects them yet.

    Let a and b be the numbers of tokens in which they differ from the center, and d the most in which they may
    differ from each other. They share (a + b - d) / 2 of these tokens at least, which is the sum of
    their ``excess`` by a factor. The first that they share has all the others behind it in both, so it can't stand near
    the end of either. In the member nearer to the center it stands among the first d / 2.
    """
    label = F.coalesce("group_key", "content").alias("label")
    index = differences.where("content != lead").join(labels, F.col("content") == F.col("node"), "left").select(
        "lead", "content", "n", "apart", "excess", label, F.posexplode("tokens").alias("at", "token")
    )
    x = index.where("excess > 0").alias("x")
    y = index.where(F.col("at") * (100 + percent) <= F.col("n") * (100 - percent)).alias("y")
    shared = (F.col("x.excess") + F.col("y.excess")) / (2 * (100 + percent))
    early = (F.col("x.apart") - F.col("x.at") >= shared) & (F.col("y.apart") - F.col("y.at") >= shared)
    nearer = F.struct("y.excess", "y.content") < F.struct("x.excess", "x.content")
    pairs = x.join(y, ["lead", "token"]).where(early & nearer & (F.col("x.label") != F.col("y.label")) & _near("x.n", "y.n", percent))
    return pairs.select(F.least("x.content", "y.content").alias("dst"), F.greatest("x.content", "y.content").alias("src")).distinct()


def _components(features: DataFrame, ids: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    labelled = ids.join(labels, F.col("content") == F.col("node"), "left").select(
        "content", "id", F.coalesce("group_key", "content").alias("label")
    )
    least = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    of_content = labelled.join(least, "label").select("content", "component_id")
    return features.select("id", "n", "content").join(of_content, "content", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
