"""Helpers shared by the corpus operators: stored intermediate tables, row numbering, hashes."""

import gc
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixlens.session import work_path, write_step


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and return it as stored.

    This cuts the lineage: later steps reread the files if an executor is lost. The shuffle files of the write go as soon as it is
    done. Those of other jobs, such as checkpoints between the steps, go once the driver has collected their plans as garbage, which can
    take half an hour, so each step first asks for the collection. Python's comes first, since its unused objects hold on to plans of the driver.
    """
    return keep_until(df, name)[0]


def keep_until(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`keep`, with a function that deletes the stored rows after their last use."""
    folder = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    write_step(df, folder)

    def drop() -> None:
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return df.sparkSession.read.schema(df.schema).parquet(folder), drop


def with_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``new`` at its end; columns of the same names, in any case, give way."""
    taken = {name.lower() for name in new}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *(value.alias(name) for name, value in new.items()))


def number_rows(df: DataFrame, group: str, order: list[str], out: str, cells: int = 4096) -> DataFrame:
    """Add ``out``: the rows of each ``group`` numbered from 0 without gaps.

    ``group`` holds no null. Rows are dealt into cells by a hash of the ``order`` columns, so that a group
    that holds most of the rows is numbered by many tasks. A window over the
    cells' row counts (one row for each group and cell) gives each cell its start.
    """
    cell = F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")
    dealt = df.withColumn("_cell", cell)
    counts = dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    placed = dealt.withColumn("_in_cell", F.row_number().over(within) - 1).join(starts, [group, "_cell"])
    return placed.select(*df.columns, (F.col("_start") + F.col("_in_cell")).alias(out))


def utf8_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes; of no bytes for null."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
