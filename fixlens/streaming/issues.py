"""Running counts of current issues per project and status, from a stream of exports.

The stream keeps the latest status of each issue key as state. A record that is newer than the state moves its
issue from one status to another; each batch stores by how much it changed the counts, which is a row per
project and status at most. Counts are the sum of these changes, so reading them doesn't grow with the number of records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fixlens import schemas
from fixlens.session import exists
from fixlens.sources.tables import stream_table

_CHANGES = "batch long, project string, status string, change long"


def _moves(records: DataFrame) -> DataFrame:
    """(``project``, ``status``, ``change``): -1 where an issue leaves a status, and 1 where it enters one."""
    def update(key, batches, state):
        import pandas as pd

        before = state.get if state.exists else None
        latest = before
        for batch in batches:
            newest = batch.loc[batch["at"].idxmax()]
            if latest is None or newest["at"] > latest[0]:
                latest = int(newest["at"]), newest["project"], newest["status"]
        if latest != before:
            state.update(latest)
        moved = before is None or latest[1:] != tuple(before)[1:]
        rows = [(*side[1:], change) for side, change in ((before, -1), (latest, 1)) if side is not None] if moved else []
        yield pd.DataFrame(rows, columns=["project", "status", "change"])

    named = records.where("issue_key is not null and issue_id is not null and exported_at is not null")
    return named.select("issue_key", "project", "status", F.unix_micros("exported_at").alias("at")).groupBy("issue_key").applyInPandasWithState(
        update, "project string, status string, change long", "at long, project string, status string", "append", GroupStateTimeout.NoTimeout
    )


def open_issue_counts(spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Counts of current issues by (project, status) once every available record has arrived.

    The latest export of a key decides its status, in whatever order records arrive. A later run with the same ``folder`` resumes:
    state and finished batches lie in its checkpoint. A batch that runs again after a stop stores the same rows again, and equal rows count once.
    Records without a key, an id or an export time are left out.
    """
    def store(moves: DataFrame, batch: int) -> None:
        changes = moves.groupBy("project", "status").agg(F.sum("change").alias("change")).where("change != 0")
        changes.select(F.lit(batch).cast("long").alias("batch"), "*").write.mode("append").parquet(f"{folder}/changes")

    records = stream_table(spark, source_path, schemas.ISSUES, max_files_per_trigger)
    query = (
        _moves(records).writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = exists(spark, f"{folder}/changes")
    changes = spark.read.schema(_CHANGES).parquet(f"{folder}/changes") if stored else spark.createDataFrame([], _CHANGES)
    return changes.distinct().groupBy("project", "status").agg(F.sum("change").alias("issues")).where("issues > 0")
