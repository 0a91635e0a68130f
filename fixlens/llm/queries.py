"""The corpus operators applied to the tables of a folder, with the digests of their results that users compare."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixlens.llm import personal_data, quality_rules, secret_scan, spans
from fixlens.llm.common import utf8_crc32
from fixlens.llm.decontamination import find_leaks
from fixlens.llm.language import learn_languages, name_languages
from fixlens.llm.licenses import find_licenses
from fixlens.llm.ngram_join import similar_groups
from fixlens.llm.ranked_search import rank_documents
from fixlens.llm.repeated_text import remove_repeats
from fixlens.llm.sharding import assign_shards
from fixlens.llm.warc import archive_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with equal texts together."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", utf8_crc32(F.col("text")).alias("text_crc32"))
    return assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links of 90 % Jaccard similarity of their 3-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    found = remove_repeats(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back."""
    return archive_pages(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _counted(found: Column, names: list[str], strict: int) -> list[Column]:
    """Number of spans of each strict kind, the digest of the strict spans, and all spans."""
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(found, lambda s: s["kind"] < strict)
    return [
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(names[:strict])),
        F.sha2(spans.written(base, names), 256).alias("base_sha256"), spans.written(found, names).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_counted(F.col("personal_data"), personal_data.KINDS, 4))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.samples_from(docs)))
    return found.select("doc_id", *_counted(F.col("secrets"), secret_scan.KINDS, 3))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of all documents, and whether the current policy keeps them."""
    rated = quality_rules.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails("base").alias("base_failed"), (~quality_rules.fails("v1")).alias("kept"), "failed",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from four fifths of the labelled ones; the others are held out."""
    docs = _table(spark, folder, "documents")
    held_out = utf8_crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = learn_languages(docs.where(~held_out))
    found = name_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark question by the words they share."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
