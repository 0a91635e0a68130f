"""Merge streamed batches of exported issue records into a current-issues table.

The table keeps, for each micro-batch, the records exported last among the batch's own, and nothing stored
is rewritten: a batch costs what it holds. Readers take the record exported last of each
key. Copies collapse and older records never win, so a batch that runs again after a stop, or a file that
repeats old records, changes nothing. The stream's checkpoint records finished batches, so a restart
with the same folder resumes with the next one.

Reading costs more with each batch that repeats keys. So after a few batches the stream merges all into a new
table of current records, from which later reads start, and deletes what it covers. It does so again whenever its number of
batches has doubled, so that all merges together write no more than twice the table. Only what the same run wrote is deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fixlens import schemas
from fixlens.operators.issues import latest_issue_per_key
from fixlens.session import delete_folder, exists, folder_names
from fixlens.sources.tables import stream_table

#: What counts per status need of a record.
STATUS_COLUMNS = ["issue_key", "project", "status", "exported_at"]


class IssueTable:
    """The current issues under ``folder``, with all columns of the export or only some.

    ``folder/batches/<id>`` holds the records of a batch and ``folder/compacted/<id>`` all current
    records before it.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: list[str] | None = None):
        self.spark = spark
        self.folder = folder
        self.columns = columns or schemas.ISSUES.fieldNames()
        self._written: dict[str, list[int]] = {"batches": [], "compacted": []}

    def _write(self, records: DataFrame, kind: str, number: int) -> None:
        if not exists(self.spark, f"{self.folder}/{kind}/{number}"):
            self._written[kind].append(number)
        records.write.mode("append").parquet(f"{self.folder}/{kind}/{number}")

    def _numbers(self, kind: str) -> list[int]:
        return sorted(int(name) for name in folder_names(self.spark, f"{self.folder}/{kind}") if name.isdigit())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch of records."""
        self._write(latest_issue_per_key(batch, self.columns), "batches", batch_id)

    def read(self) -> DataFrame:
        """The record of each issue key that was exported last."""
        return latest_issue_per_key(self._stored(self.columns), self.columns)

    def read_counts(self) -> DataFrame:
        """Current issues per project and status."""
        latest = latest_issue_per_key(self._stored(STATUS_COLUMNS), STATUS_COLUMNS)
        return latest.groupBy("project", "status").agg(F.count(F.lit(1)).alias("issues"))

    def compact(self) -> None:
        """Store the current records; earlier batches aren't read any more. The last one still is, as it may run again.

        What is covered and was written by this object is deleted, so DataFrames read before can't be used any more.
        """
        batches = self._numbers("batches")
        if not batches:
            return
        last = batches[-1]
        if not exists(self.spark, f"{self.folder}/compacted/{last}/_SUCCESS"):
            self._write(self.read(), "compacted", last)
        for kind, numbers in self._written.items():
            for number in [n for n in numbers if n < last]:
                delete_folder(self.spark, f"{self.folder}/{kind}/{number}")
                numbers.remove(number)

    def _stored(self, columns: list[str]) -> DataFrame:
        schema = StructType([schemas.ISSUES[name] for name in columns])
        whole = [n for n in self._numbers("compacted") if exists(self.spark, f"{self.folder}/compacted/{n}/_SUCCESS")]
        since = whole[-1] if whole else 0
        paths = [f"{self.folder}/compacted/{n}" for n in whole[-1:]]
        paths += [f"{self.folder}/batches/{n}" for n in self._numbers("batches") if n >= since]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def run_issue_stream(
    spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = 1, columns: list[str] | None = None,
    compact_every: int = 16,
) -> IssueTable:
    """Stream exported issue records from ``source_path`` into an :class:`IssueTable`
    under ``folder`` and wait until every available record has been merged. The table is compacted after ``compact_every`` batches
    of this run, then after twice as many, and so on.

    Records without an id or a key are not merged (the batch scan routes them
    to its rejects).
    """
    table = IssueTable(spark, folder, columns)
    stream = stream_table(spark, source_path, schemas.ISSUES, max_files_per_trigger).where(
        F.col("issue_key").isNotNull() & F.col("issue_id").isNotNull()
    )

    merged, compact_at = 0, compact_every

    def merge(batch: DataFrame, batch_id: int) -> None:
        nonlocal merged, compact_at
        table.merge(batch, batch_id)
        merged += 1
        if merged == compact_at:
            table.compact()
            compact_at *= 2

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def upsert_issue_batches(spark: SparkSession, source_path: str, folder: str) -> DataFrame:
    """The current-issues table after every available batch has been merged."""
    return run_issue_stream(spark, source_path, folder, None).read()
