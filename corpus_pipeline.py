"""From raw documents to training sequences: filter, remove near copies and test questions, mask personal data, pack.

Each stage takes what the stage before it kept, as reread from Parquet, and all but the last return
the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixlens.llm import personal_data, quality_rules
from fixlens.llm.common import keep
from fixlens.llm.decontamination import find_leaks
from fixlens.llm.ngram_join import similar_groups
from fixlens.llm.packing import pack_documents
from fixlens.llm.queries import vocabulary
from fixlens.llm.spans import masked


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current quality policy keeps. A row without text has no words and goes."""
    rated = quality_rules.ledger(docs.select(F.struct("*").alias("document"), "text"))
    return rated.where(~quality_rules.fails("v1")).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that links of 80 % Jaccard similarity (of 5-word shingles) connect, the one with the smallest id.

    Rows without an id stay; so do all rows of an id that stays.
    """
    copies = similar_groups(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_test_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark table, also not with other numbers, names or units.

    Rows without a text or an id stay.
    """
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew. A null text stays null."""
    found = personal_data.find_personal_data(docs.select(F.struct("*").alias("document"), "text"))
    found = found.select("document", masked(F.col("text"), F.col("personal_data"), personal_data.KINDS).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens. A null text is the end mark alone."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_test_questions),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
