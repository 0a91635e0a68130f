"""fixlens: bug-fix analytics on Spark.

From exported issue-tracker records and version-control history, fixlens
selects the bugs fixed in a period, links them to the commits whose messages
name them, and builds analysis-ready datasets: a per-bug dataset of people,
dates, discussion and code churn, plus logs of field changes, comments and
file-level changes, with free text reduced to word-frequency digests.

Every step is a ``DataFrame -> DataFrame`` operator made from built-in Spark
expressions, so that all projects run in one distributed job.
"""

__version__ = "0.1.0"
