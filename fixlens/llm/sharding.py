"""Deal documents into contiguous shards of nearly equal bytes, keeping equal texts together.

Minimax contiguous partition. Texts are ordered by a hash. Runs of that order are atoms,
which aren't cut; so equal texts always share a shard. A binary search finds
the smallest capacity with which a greedy pass needs no more than the given number of
shards, and the cuts are made under that capacity.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.common import number_rows, with_columns

#: Bits of the text hash that name an atom: at most 65,536 sums reach the driver, for any number of documents.
ATOM_BITS = 16


def _reach(sums: np.ndarray, at: int, capacity: int) -> int:
    """Farthest cut of a shard that begins at atom ``at`` and holds ``capacity`` at most."""
    return int(np.searchsorted(sums, sums[at] + capacity, "right")) - 1


def _greedy(sums: np.ndarray, shards: int, capacity: int) -> list[int]:
    cuts = [0]
    for _ in range(shards):
        cuts.append(_reach(sums, cuts[-1], capacity))
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which the ordered atoms fit into ``shards`` contiguous shards."""
    sums = np.concatenate(([0], np.cumsum(sizes)))
    low, high = int(max(sizes, default=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _greedy(sums, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def cut_atoms(sizes: np.ndarray, shards: int) -> list[int]:
    """Where the shards end: no shard is above the smallest capacity, and under it the sizes are even.

    From the right, the greedy pass gives the earliest feasible place of each cut. Between that
    and the shard's reach, the cut nearest to an equal share of what is left is taken.
    """
    capacity = smallest_capacity(sizes, shards)
    sums = np.concatenate(([0], np.cumsum(sizes)))
    backwards = np.concatenate(([0], np.cumsum(sizes[::-1])))
    earliest = [len(sizes) - c for c in _greedy(backwards, shards, capacity)][::-1]
    cuts, at = [], 0
    for k in range(1, shards):
        share = sums[at] + (sums[-1] - sums[at]) / (shards - k + 1)
        right = int(np.searchsorted(sums, share))
        near = right if right == 0 or sums[min(right, len(sizes))] - share < share - sums[right - 1] else right - 1
        at = min(max(near, earliest[k], at), _reach(sums, at, capacity))
        cuts.append(at)
    return [*cuts, len(sizes)]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8), ``shard`` (from 0) and ``slot`` (place in the shard,
    from 0 without gaps) to ``docs``.

    Sizes of shards differ by little: by an atom, about a 65,536th of all bytes, or by a group
    of equal texts if that is larger than a shard's share. Null texts form one group of size 8 each.
    Null and repeated ids are rows like others. Columns of ``docs`` named size, shard or slot are replaced.
    """
    atom = F.shiftrightunsigned(F.xxhash64(text_col), 64 - ATOM_BITS).cast("int")
    sized = with_columns(docs, {"size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8}).withColumn("_atom", atom)
    sums = np.zeros(1 << ATOM_BITS, np.int64)
    for row in sized.groupBy("_atom").agg(F.sum("size").alias("bytes")).collect():
        sums[row["_atom"]] = row["bytes"]
    cuts = F.array(*[F.lit(c) for c in cut_atoms(sums, shards)[:-1]]).cast("array<int>")
    dealt = with_columns(sized, {"shard": F.size(F.filter(cuts, lambda c: c <= F.col("_atom")))})
    dealt = dealt.drop(*[c for c in dealt.columns if c.lower() == "slot"])
    return number_rows(dealt, "shard", [id_col, "_atom"], "slot").drop("_atom")
