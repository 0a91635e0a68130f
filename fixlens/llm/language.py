"""Name the language of texts with a small convolutional network over their bytes.

Filters of several widths slide over a fixed-length window of bytes. Each keeps its strongest response, and a
softmax over these gives a probability for each language. A filter's response is a sum of table rows, one for
each byte under it, so a window takes a few table look-ups and no multiplication.

The network is trained with NumPy on windows from labelled texts, and applied to all windows of each text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.blocks import Block, text_blocks
from fixlens.llm.common import with_columns

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNKNOWN = "und"

#: Bounds of the training sample: windows for each language, and in all.
WINDOWS_PER_LANGUAGE = 2000
TRAINING_WINDOWS = 40_000

#: Windows that are computed at a time, so that the responses stay in a core's cache.
_CHUNK = 64


@dataclass
class Network:
    """``tables[w][j]`` holds the response of the filters of width w to each byte at their place j; byte 0 is padding."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables, self.bias, self.weights, self.shift]

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the responses by window, place and filter."""
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for j in range(1, len(table)):
                total += table[j].take(windows[:, j:j + places], axis=0)
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The softmax for each window (rows of bytes)."""
        strongest = np.empty((len(windows), len(self.bias)), np.float32)
        for at in range(0, len(windows), _CHUNK):
            chunk = windows[at:at + _CHUNK]
            strongest[at:at + _CHUNK] = np.concatenate([r.max(axis=1) for r in self.responses(chunk)], axis=1)
        return _softmax(np.maximum(strongest + self.bias, 0) @ self.weights + self.shift)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _gradients(network: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; only the place of a filter's strongest response takes part."""
    rows = np.arange(len(windows))
    strongest, places = [], []
    for response in network.responses(windows):
        places.append(response.argmax(axis=1))
        strongest.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    hidden = np.maximum(np.concatenate(strongest, axis=1) + network.bias, 0)
    error = _softmax(hidden @ network.weights + network.shift)
    error[rows, labels] -= 1
    error /= len(windows)
    back = (error @ network.weights.T) * (hidden > 0)
    tables = []
    for k, (table, place) in enumerate(zip(network.tables, places)):
        gradient = np.zeros_like(table)
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        for j in range(len(table)):
            np.add.at(gradient[j], (windows[rows[:, None], place + j], np.arange(FILTERS)), part)
        tables.append(gradient)
    return [*tables, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, labels: list[str], passes: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network by Adam. In each pass, half of the windows are cut to a random length, as short texts are."""
    random = np.random.default_rng(seed)
    languages, targets = np.unique(np.array(labels, object).astype(str), return_inverse=True)
    some = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    width = FILTERS * len(WIDTHS)
    network = Network(
        languages.tolist(), [some(w, 256, FILTERS) for w in WIDTHS], np.zeros(width, np.float32),
        some(width, len(languages)), np.zeros(len(languages), np.float32),
    )
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    steps = passes * -(-len(windows) // batch)
    step = 0
    for _ in range(passes):
        length = np.where(random.random(len(windows)) < 0.5, WINDOW, random.integers(8, WINDOW, len(windows)))
        cut = np.where(np.arange(WINDOW) < length[:, None], windows, 0)
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            step += 1
            speed = rate * (1 - (step - 1) / steps)
            for value, gradient, (mean, square) in zip(network.parameters(), _gradients(network, cut[chosen], targets[chosen]), means):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                value -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def _windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block's texts, zeros after the end of a text, and for each text the range of its windows."""
    lengths = np.diff(block.bounds)
    counts = -(-lengths // WINDOW)
    ranges = np.r_[0, np.cumsum(counts)]
    starts = np.repeat(block.bounds[:-1] - WINDOW * ranges[:-1], counts) + WINDOW * np.arange(ranges[-1])
    padded = np.r_[block.data, np.zeros(WINDOW, np.uint8)]
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    left = np.repeat(block.bounds[1:], counts) - starts
    short = np.flatnonzero(left < WINDOW)
    windows[short] *= np.arange(WINDOW) < left[short, None]
    return windows, ranges


def training_windows(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[np.ndarray, list[str]]:
    """Windows from random places of labelled texts, with their languages.

    A language gives WINDOWS_PER_LANGUAGE windows at most, from as many texts as it has, and all
    together TRAINING_WINDOWS, so that the sample stays small beside any corpus. Texts are chosen by a hash of their ids.
    """
    texts = labelled.select(
        F.xxhash64(id_col).alias("hash"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().orderBy(F.desc("count")).limit(TRAINING_WINDOWS).collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), []
    wanted = max(1, min(WINDOWS_PER_LANGUAGE, TRAINING_WINDOWS // len(counts)))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, min(1.0, wanted / n), min(16, -(-wanted // n))) for lang, n in counts.items()], "lang string, share double, windows int"
    )
    chosen = texts.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    place = F.pmod(F.xxhash64("hash", "window"), F.greatest(F.char_length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    cut = chosen.withColumn("window", F.explode(F.sequence(F.lit(1), "windows"))).select(
        "lang", F.substring("text", place, F.lit(WINDOW)).alias("text"), "hash", "window"
    )
    rows = cut.orderBy("hash", "window").collect()
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, row in enumerate(rows):
        found = np.frombuffer(row["text"].encode()[:WINDOW], np.uint8)
        windows[i, :len(found)] = found
    return windows, [r["lang"] for r in rows]


def _predict(network: Network) -> Callable:
    names = pa.array(network.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                windows, ranges = _windows(block)
                n = len(ranges) - 1
                sums = np.zeros((len(windows) + 1, len(names)))
                np.cumsum(network.probabilities(windows), axis=0, out=sums[1:])
                mean = (sums[ranges[1:]] - sums[ranges[:-1]]) / np.maximum(np.diff(ranges), 1)[:, None]
                best = mean.argmax(axis=1)
                score = np.clip(mean[np.arange(n), best], 0, 1)
                kept = [batch.column(i).slice(block.first, n) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, names.take(pa.array(best)), pa.array(score)], [*batch.schema.names[:-1], "lang_pred", "score"])

    return run


def name_languages(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``, the mean probability of that language over the text's windows.

    A null text and one without any letter is UNKNOWN with score 0; so is every text if ``network`` is None.
    Columns of ``docs`` named lang_pred or score are replaced. Rows aren't changed otherwise, repeated ones included.
    """
    others = [c for c in docs.columns if c.lower() not in {text_col.lower(), "lang_pred", "score"}]
    text = F.col(text_col).cast("string")
    readable = F.when(text.rlike(r"\p{L}"), text)
    if network is None:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*others, readable.isNotNull().alias("_readable"), readable.alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    found = rows.mapInArrow(_predict(network), schema)
    return with_columns(found, {
        "lang_pred": F.when(F.col("_readable"), F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("_readable"), F.col("score")).otherwise(0.0),
    }).drop("_readable")


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """A network for the languages of ``labelled``; None if no row has both a language and a text with a letter."""
    windows, labels = training_windows(labelled, id_col, text_col, lang_col)
    return train(windows, labels) if labels else None
