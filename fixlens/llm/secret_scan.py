"""Find passwords, keys and other secrets in texts, with column expressions only.

Patterns find assignments to names like ``password``, access key ids and long hexadecimal
strings; these stand. Other long strings are judged by two Markov models of characters, one of
random strings and one of ordinary identifiers, both trained from labelled samples. A
string whose log-likelihood ratio favours the random model is a secret. The
models have one number for each pair of characters, so they are small for any number of samples.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixlens.llm.common import with_columns
from fixlens.llm.spans import apart, matches

KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]+"
_HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"

#: Strings that the models judge, and their characters.
_LONG = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{20,}+(?![\p{L}\p{N}])"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Words, numbers and versions joined as in paths, file names and identifiers.
_PART = r"(?:[A-Za-z][a-z]++(?:[A-Z][a-z]++)*+|[A-Z]++|[a-z])?+[0-9]{0,8}+"
_ORDINARY = rf"(?<![\p{{L}}\p{{N}}+/_=-]){_PART}(?:[/_=+-]{_PART})*+(?![\p{{L}}\p{{N}}+/_=-])"

#: Words that paths and identifiers often hold, for texts that have few of either.
_NAMES = (
    "about account admin android api app archive article assets author backup bin blog book build cache category chapter class client "
    "cloud code comment common company component config contact content core css data default design detail dev docs document download "
    "edit email en event example export feature file font forum gallery get global group guide header help history home html http icon "
    "image img import index info install item java job js key language large lib library license link list local login mail main manager "
    "map media menu message mobile model module music name network new news number object online order org package page panel photo "
    "picture player plugin post press price private product profile project public query question read release request research review "
    "script search section secure server service session set shop simple site size small software source src staff start state static "
    "status store story style summary support system tag team template test text theme time title tool topic type update upload url user "
    "util value version video view web week widget wiki window work world xml zone"
).split()


def strict_spans(text: Column) -> Column:
    """Assignments, access key ids and hexadecimal strings, by start, then kind."""
    assign = F.filter(matches(text, _ASSIGN, 0, "[:=]"), lambda s: F.char_length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 12)
    access = F.filter(matches(text, _ACCESS, 1, "AKIA"), lambda s: F.char_length(s["value"]) >= 18)
    return in_order(F.concat(assign, access, matches(text, _HEX, 2, "[0-9a-f]{16}")))


def in_order(spans: Column) -> Column:
    """Spans sorted by start, then kind."""
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s.alias("span"))))
    return F.transform(keyed, lambda k: k["span"])


def _pair(value: Column, i: Column) -> Column:
    """Number of the pair of characters at place ``i``; characters outside ``_LETTERS`` share one number."""
    letter = lambda at: F.instr(F.lit(_LETTERS), F.substring(value, at, F.lit(1)))
    return letter(i) * (len(_LETTERS) + 1) + letter(i + 1)


def _places(value: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.char_length(value) - 1, F.lit(1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from rows (value, random): random strings and ordinary identifiers."""
    value = F.col("value")
    pairs = samples.where(F.char_length("value") > 1).select("random", F.explode(F.transform(_places(value), lambda i: _pair(value, i))).alias("pair"))
    size = len(_LETTERS) + 1
    seen = {True: [0] * size**2, False: [0] * size**2}
    for row in pairs.where("random is not null").groupBy("random", "pair").count().collect():
        seen[row["random"]][row["pair"]] += row["count"]
    random, ordinary = _model(seen[True], size), _model(seen[False], size)
    return [log(a / b) for a, b in zip(random, ordinary, strict=True)]


def _model(seen: list[int], size: int) -> list[float]:
    """Probability of each character after each other one; where that was seen rarely, its probability after any."""
    after_any = [1 + sum(seen[second::size]) for second in range(size)]
    share = [n / sum(after_any) for n in after_any]
    total = [sum(seen[first * size:(first + 1) * size]) for first in range(size)]
    return [(seen[first * size + second] + 5 * share[second]) / (total[first] + 5) for first in range(size) for second in range(size)]


def _composed(name: Column) -> Column:
    """An ordinary string with digits and separators around a word: a dated path, a file name, a long number or a versioned identifier."""
    number = lambda seed, below: F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(below))
    other = lambda seed: F.get(F.array(*map(F.lit, _NAMES)), number(seed, len(_NAMES)).cast("int"))
    day = F.date_add(F.lit("1995-01-01").cast("date"), number(0, 13000).cast("int"))
    dated = lambda form: F.date_format(day, form)
    small, large = number(1, 30).cast("string"), number(2, 1000000).cast("string")
    forms = [
        F.concat_ws("/", other(3), dated("yyyy/MM/dd"), name), F.concat_ws("-", name, other(4), dated("yyyy-MM-dd")),
        F.concat_ws("_", other(5), dated("yyyyMMdd"), name), F.concat(name, F.lit("_"), other(6), F.lit("_v"), small),
        F.concat(other(7), F.lit("/"), name, small, F.lit("/"), large), F.concat(F.initcap(other(8)), F.initcap(name), F.initcap(other(9)), small),
        F.upper(F.concat_ws("_", name, other(10), small)), F.concat(other(11), F.lit("="), F.abs(F.xxhash64(name)).cast("string"), F.lit("-"), name),
        F.concat(name, F.initcap(other(12)), F.initcap(other(13)), F.initcap(other(14))),
    ]
    return F.get(F.array(*forms), number(15, len(forms)).cast("int"))


def samples_from(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = 2000) -> DataFrame:
    """Labelled samples: ordinary words, paths and identifiers, and random strings made from their digests.

    The ordinary ones stand in a bounded sample of ``documents`` texts, outside of what the patterns find, or are composed of their
    words and common names, so that digits and separators are seen in any corpus. The sample takes the rows of the
    least hashes, so it is the same for each run.
    """
    chosen = docs.select(F.xxhash64(id_col).alias("order")).distinct().orderBy("order").limit(documents)
    few = docs.select(F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "order")
    clean = F.regexp_replace("text", f"{_ASSIGN}|{_ACCESS}|{_HEX}", " ")
    found = few.select(F.explode(F.regexp_extract_all(clean, F.lit(_ORDINARY), F.lit(0))).alias("value")).where(F.char_length("value") >= 6)
    names = docs.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(_NAMES)), " ")).alias("value"))
    word = found.union(names).distinct()
    composed = F.when(F.col("value").rlike("^[A-Za-z]+$"), _composed(F.col("value"))).otherwise(F.col("value"))
    digest = F.sha2("value", 256)
    made = F.when(F.ascii(digest) % 2 == 0, F.substring(digest, 1, 32)).otherwise(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))
    labelled = lambda value, random: F.struct(value.alias("value"), F.lit(random).alias("random"))
    return word.select(F.inline(F.array(labelled(F.col("value"), False), labelled(composed, False), labelled(made, True))))


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs; above 0, it looks random."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_places(value), F.lit(0.0), lambda total, i: total + F.get(table, _pair(value, i))) / F.char_length(value)


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``secrets`` to ``docs``: the spans of whole texts by start, then kind (``KINDS``).

    Spans of the patterns always stand. A string of 20 characters or more that overlaps none is added if its mean
    log-likelihood ratio under ``ratios`` (see ``train``) is above ``least``. A null text has no spans. All rows and other
    columns stay as they are, but a column named secrets is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("_strict", strict_spans(text)).withColumn("_long", matches(text, _LONG, 3, "[A-Za-z0-9+/_=-]{20}"))
    random = F.filter(apart(F.col("_long"), F.col("_strict")), lambda s: likelihood_ratio(s["value"], ratios) > least)
    return with_columns(found, {"secrets": in_order(F.concat("_strict", random))}).drop("_strict", "_long")
