"""Find personal data by weak supervision, with column expressions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; these stand.
Looser ones find further candidates: numbers written like phone or identity numbers and
addresses without a full domain. Three labelers vote on every span: a regular
expression for its form, a gazetteer of prefixes and hosts, and the words before it.
Expectation-maximisation estimates from the counts of vote patterns how reliable each labeler is. Its
estimates label the spans, and a naive Bayes classifier learns from these which
features of a span speak for personal data. Only counts, of bounded number, reach the driver.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixlens.llm.common import with_columns
from fixlens.llm.spans import apart, matches

#: Kinds of spans; the first four are those of the strict patterns.
KINDS = ["email", "ip", "card", "phone", "number", "address"]

_LOCAL = r"A-Za-z0-9._%+-"

#: What each kind looks like and a cheap pattern that its texts match. Repeats don't give back, so long texts need no stack.
_PATTERNS = [
    (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    (r"[0-9](?:[\x20-]?[0-9])++", "[0-9][ -]?[0-9]"),
    (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    (r"(?<![\p{L}\p{N}.+-])\(?[0-9]{2,4}\)?[\x20-][0-9]{2,4}[\x20-][0-9]{3,4}(?![\p{L}\p{N}.-])", "[0-9][ -][0-9]"),
    (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?![A-Za-z0-9.-])", "@"),
]

#: Words before a span that name personal data or other numbers.
_PERSONAL = r"(?i)\b(phone|tel|telephone|mobile|cell|fax|call|contact|mail|email|e-mail|card|visa|account|ssn|social|address|ip)\b"
_OTHER = r"(?i)\b(version|isbn|issn|page|pages|chapter|section|figure|table|order|item|part|serial|invoice)\b"

#: Country and area prefixes, card prefixes, private address ranges and mail hosts.
_KNOWN = r"(?i)^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?(800|888|877|866|555)|3[47]|4|5[1-5]|6011|10\.|192\.168\.|172\.)|@(mail|smtp|gmail|yahoo|outlook|hotmail)"
_FORM = r"^(\+[0-9]{1,3}[ (-].*|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}|[0-9]{4}([ -])[0-9]{4}\3[0-9]{4}\3[0-9]{4}|[^@]+@[^@]+\.[A-Za-z]{2,}|([0-9]{1,3}\.){3}[0-9]{1,3})$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(digits), F.lit(1)))

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _is_valid(kind: int) -> Callable[[Column], Column]:
    """Whether a match of a strict pattern stands."""
    digits = lambda span: _digits(span["value"])
    return [
        lambda span: F.lit(True),
        lambda span: span["value"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
        lambda span: F.when(F.char_length(digits(span)).between(16, 19), luhn(digits(span))).otherwise(False),
        lambda span: F.char_length(digits(span)).between(8, 15),
    ][kind]


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind and start."""
    return F.concat(*[F.filter(matches(text, *_part(kind)), _is_valid(kind)) for kind in range(4)])


def loose_spans(text: Column) -> Column:
    return F.concat(*[matches(text, *_part(kind)) for kind in (4, 5)])


def _part(kind: int) -> tuple[str, int, str]:
    pattern, needs = _PATTERNS[kind]
    return pattern, kind, needs


def _traits(text: Column, span: Column) -> list[Column]:
    """The votes of the three labelers (1 for personal data, -1 against, 0 for neither), then the features of a span."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    context = F.when(before.rlike(_PERSONAL), 1).when(before.rlike(_OTHER), -1).otherwise(0)
    form = F.when(span["value"].rlike(_FORM), 1).otherwise(-1)
    known = F.when(span["value"].rlike(_KNOWN), 1).otherwise(0)
    length = F.least(F.char_length(_digits(span["value"])), F.lit(19))
    marks = F.least(F.char_length(F.regexp_replace(span["value"], "[A-Za-z0-9]", "")), F.lit(5))
    return [form, known, context, span["kind"], length, marks]


def _trait(text: Column, span: Column) -> Column:
    return F.array(*[t.cast("int") for t in _traits(text, span)])


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns: the probability that a span of each pattern is personal data."""
    belief = {votes: 0.5 + 0.15 * sum(votes) for votes in counts}
    labelers = range(len(next(iter(counts), ())))
    for _ in range(rounds):
        sums = {True: 1.0, False: 1.0}
        seen: dict = defaultdict(lambda: 1.0)
        for votes, n in counts.items():
            for truth, part in ((True, belief[votes]), (False, 1 - belief[votes])):
                sums[truth] += n * part
                for k in labelers:
                    seen[truth, k, votes[k]] += n * part
        for votes in counts:
            yes, no = (sums[t] * prod(seen[t, k, votes[k]] / (sums[t] + 2) for k in labelers) for t in (True, False))
            belief[votes] = yes / (yes + no)
    return belief


@dataclass
class SpanClassifier:
    """Log odds of the features of a span, by place among the features and value."""

    prior: float
    odds: dict[tuple[int, int], float]

    def accepts(self, text: Column, span: Column) -> Column:
        features = _trait(text, span)
        score = F.lit(self.prior)
        for place in sorted({p for p, _ in self.odds}):
            chosen = F.get(features, place)
            rule = F.lit(0.0)
            for (p, value), odds in self.odds.items():
                rule = F.when(chosen == value, odds).otherwise(rule) if p == place else rule
            score = score + rule
        return score > 0


def train(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from all spans, strict and loose, of ``docs``; the number of distinct traits is bounded."""
    text = F.col(text_col)
    spans = F.concat(strict_spans(text), loose_spans(text))
    found = docs.where(text.rlike("@|[0-9]")).select(text_col, F.explode(spans).alias("span"))
    counts = {tuple(r["trait"]): r["count"] for r in found.select(_trait(text, F.col("span")).alias("trait")).groupBy("trait").count().collect()}
    by_votes: dict = defaultdict(int)
    for trait, n in counts.items():
        by_votes[trait[:3]] += n
    belief = reliabilities(by_votes)
    sums, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for trait, n in counts.items():
        for truth, part in enumerate((1 - belief[trait[:3]], belief[trait[:3]])):
            sums[truth] += n * part
            for place in (2, 4, 5):  # context, digits and marks; the kind only says which pattern was looser
                seen[place, trait[place]][truth] += n * part
    return SpanClassifier(log(sums[1] / sums[0]), {k: log(yes / sums[1]) - log(no / sums[0]) for k, (no, yes) in seen.items()})


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None, text_col: str = "text") -> DataFrame:
    """Add ``personal_data`` to ``docs``: the spans of whole texts by kind (``KINDS``) and start.

    Spans of the strict patterns always stand. Looser ones that overlap none are added if the
    classifier takes them for personal data; without one, it is trained on ``docs``. A null text has no spans. All
    rows and other columns stay as they are, but a column named personal_data is replaced.
    """
    classifier = classifier or train(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("_strict", strict_spans(text)).withColumn("_loose", apart(loose_spans(text), F.col("_strict")))
    more = F.filter("_loose", lambda s: classifier.accepts(text, s))
    return with_columns(found, {"personal_data": F.concat("_strict", more)}).drop("_strict", "_loose")
