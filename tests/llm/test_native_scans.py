"""Personal data, secrets and quality rules against plain searches of invented texts."""

import base64
import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from fixlens.llm import personal_data, quality_rules, secret_scan


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def all_matches(text, rules):
    return [(kind, m.start(), m.end()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = [
    (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
]
SECRETS = [
    (0, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    (1, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    (2, r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def strict(rows, column, kinds):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r[column] if s.kind < kinds] for r in rows}


def test_labelers_and_classifier_separate_personal_numbers(spark):
    # Made-up numbers: those after "call" and "phone" are personal, item and page numbers aren't.
    yes = [f"please call my phone {200 + i} 555 {1000 + i} today" for i in range(150)]
    no = [f"see order item {10 + i % 80} {100 + i} {300 + i} there" for i in range(150)]
    found = personal_data.find_personal_data(table(spark, yes + no)).collect()
    hits = {r.doc_id for r in found if r.personal_data}
    assert len([i for i in hits if i < 150]) >= 140
    assert len([i for i in hits if i >= 150]) <= 10


def test_models_tell_random_strings_from_words(spark):
    words = "internationalization_of_the_service connection-manager-factory understanding_of_language responsibility_for_documents".split()
    samples = spark.createDataFrame([(w, False) for w in words * 3], "value string, random boolean")
    digests = spark.range(300).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"), F.lit(True))
    ratios = secret_scan.train(samples.union(digests))
    held_out = spark.createDataFrame([("factory_of_the_language_service", False), ("documentation-manager-connection", False)], "value string, random boolean")
    made = spark.range(1000, 1200).select(F.substring(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), 1, 32).alias("value"), F.lit(True))
    judged = held_out.union(made).select("random", (secret_scan.likelihood_ratio(F.col("value"), ratios) > 0.5).alias("said"))
    right = judged.where("random = said").count()
    assert right >= 0.97 * 202 and judged.where("said and not random").isEmpty()


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_empty_table(spark):
    none = table(spark, ["x"]).where(F.lit(False))
    assert personal_data.find_personal_data(none).collect() == []
    assert secret_scan.find_secrets(none, secret_scan.train(secret_scan.samples_from(none))).collect() == []
    assert quality_rules.ledger(none).collect() == []
