"""Toxic documents by a small convolutional network over hashed words, trained in numpy.

Every word is the sum of vectors looked up by hashes of the whole word and of its beginnings, so
that unseen inflections still resemble known words.  Filters one, two and three words wide slide
over the whole text, each filter keeps its strongest response, and a logistic layer weighs them.

Scores are calibrated by language: the network's log-odds are shifted so that 0.5 is the best
threshold for texts of that language.  The language is read off the text's own function words; no
column of the table but the text ever enters a score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import Index, map_texts

#: Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": b"the of and is with was that for are it".split(),
    "de": b"der die und ein das ist nicht auf mit von".split(),
    "fr": b"le les des et une est dans pour que du".split(),
    "es": b"el los y una por con las para se un".split(),
}
LANGUAGES = [*FUNCTION_WORDS, "other"]

BUCKETS, WIDTH, FILTERS = 1 << 15, 12, (8, 4, 4)
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words whose windows are computed at once.
STRIDE = 1 << 14


@dataclass
class Model:
    """Word vectors by hash bucket, filters by width in words, the logistic layer and a shift per language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    shifts: np.ndarray


def features(word: bytes) -> list[int]:
    """Hash buckets of a word: the word itself and its beginnings; bucket 0 stands for none."""
    whole = 1 + zlib.crc32(word) % (BUCKETS - 1)
    return [whole, *(1 + zlib.crc32(word[:n], n) % (BUCKETS - 1) if len(word) > n else 0 for n in BEGINNINGS)]


class Words:
    """The words of some texts: distinct ones with their features, and each text as numbers of them."""

    def __init__(self, texts: list[bytes]) -> None:
        index = Index()
        self.texts = [index.numbers(t.lower().split()) for t in texts]
        self.features = np.array([features(w) for w in index] or np.zeros((0, 1 + len(BEGINNINGS))), np.int32)
        language = np.full(len(index), -1)
        for i, words in enumerate(FUNCTION_WORDS.values()):
            language[[index[w] for w in words if w in index]] = i
        self.languages = np.array([self._language(language[t]) for t in self.texts], np.int64)

    @staticmethod
    def _language(found: np.ndarray) -> int:
        counts = np.bincount(found[found >= 0], minlength=len(FUNCTION_WORDS))
        return int(counts.argmax()) if counts.any() else len(FUNCTION_WORDS)


def responses(filters: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """What each distinct word adds to each filter at each place in its window, and last a blank word's zeros."""
    parts = [f[i * WIDTH : (i + 1) * WIDTH] for f in filters for i in range(len(f) // WIDTH)]
    known = (vectors @ np.concatenate(parts, axis=1)).T
    return np.concatenate([known, np.zeros((len(known), 1), known.dtype)], axis=1)


def pooled(table: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response to a text (numbers of its words) and the position of it."""
    tops, places = [], []
    for start in range(0, len(text), STRIDE):  # windows reach into the next stretch, so none is missed
        n = min(STRIDE, len(text) - start)
        stretch = text[start : start + n + len(FILTERS) - 1]
        added = table[:, np.concatenate([stretch, np.full(n + len(FILTERS) - 1 - len(stretch), table.shape[1] - 1)])]
        top, row = [], 0
        for width, count in enumerate(FILTERS, 1):
            top.append(sum(added[row + i * count : row + (i + 1) * count, i : i + n] for i in range(width)))
            row += width * count
        response = np.concatenate(top)
        at = response.argmax(axis=1)
        tops.append(response[np.arange(len(at)), at])
        places.append(start + at)
    best = np.argmax(tops, axis=0)
    columns = np.arange(len(best))
    return np.array(tops)[best, columns], np.array(places)[best, columns]


def log_odds(model: Model, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Uncalibrated log-odds and language number of each text; a text without words has the offset alone."""
    words = Words(texts)
    table = responses(model.filters, model.vectors[words.features].sum(axis=1))
    out = np.full(len(texts), model.offset)
    for i, t in enumerate(words.texts):
        if len(t):
            out[i] += np.maximum(pooled(table, t)[0] + model.bias, 0) @ model.weights
    return out, words.languages


def score(model: Model, texts: list[bytes]) -> np.ndarray:
    odds, languages = log_odds(model, texts)
    return 1 / (1 + np.exp(-np.clip(odds - model.shifts[languages], -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, least_epochs: int = 5, rate: float = 0.1, seed: int = 7) -> Model:
    """Fit the network by Adagrad on the logistic loss, one text a step, classes weighed alike.

    One text in five is kept from fitting and, with the others, sets the threshold of its language.
    Few texts are gone through more often, up to three times ``least_epochs``.
    """
    rng = np.random.default_rng(seed)
    sizes = [(w * WIDTH, n) for w, n in enumerate(FILTERS, 1)]
    model = Model(
        rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32),
        [rng.normal(0, 1 / np.sqrt(a), (a, n)).astype(np.float32) for a, n in sizes],
        np.zeros(sum(FILTERS), np.float32), rng.normal(0, 0.3, sum(FILTERS)).astype(np.float32), 0.0, np.zeros(len(LANGUAGES)),
    )
    model.vectors[0] = 0
    if not len(labels) or labels.min() == labels.max():
        model.weights[:] = 0
        model.offset = 3.0 if len(labels) and labels[0] else -3.0
        return model
    words = Words(texts)
    weight = np.where(labels == 1, len(labels) / (2 * labels.sum()), len(labels) / (2 * (1 - labels).sum()))
    seen = [np.full_like(model.vectors, 1e-6), [np.full_like(f, 1e-6) for f in model.filters], np.full_like(model.bias, 1e-6), np.full_like(model.weights, 1e-6), 1e-6]
    fitted = [i for i in range(len(labels)) if len(words.texts[i]) and i % 5]
    for _ in range(min(3 * least_epochs, max(least_epochs, 12_000 // max(1, len(fitted))))):
        for i in rng.permutation(fitted):
            t = words.texts[i]
            own, inverse = np.unique(t, return_inverse=True)
            x = model.vectors[words.features[own]].sum(axis=1)
            top, place = pooled(responses(model.filters, x), inverse)
            hidden = np.maximum(top + model.bias, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.offset, -30, 30)))
            error = float((p - labels[i]) * weight[i])
            if abs(error) < 1e-3:
                continue
            back = np.where(hidden > 0, error * model.weights, 0).astype(np.float32)
            buckets, steps, first = [], [], 0
            for width, f in enumerate(model.filters, 1):
                part = slice(first, first + f.shape[1])
                first += f.shape[1]
                at = place[part, None] + np.arange(width)
                inside = at < len(t)
                at = np.where(inside, at, 0)
                shift = (f.T * back[part, None]).reshape(-1, width, WIDTH)[inside]
                grad = (x[inverse[at]] * inside[..., None]).reshape(f.shape[1], -1).T * back[part]
                seen[1][width - 1] += grad**2
                f -= rate * grad / np.sqrt(seen[1][width - 1])
                buckets.append(words.features[t[at[inside]]].ravel())
                steps.append(np.repeat(shift, 1 + len(BEGINNINGS), axis=0))
            rows, inverse = np.unique(np.concatenate(buckets), return_inverse=True)
            grad = np.zeros((len(rows), WIDTH), np.float32)
            np.add.at(grad, inverse, np.concatenate(steps))
            seen[0][rows] += grad**2
            model.vectors[rows] -= rate * grad / np.sqrt(seen[0][rows])
            model.vectors[0] = 0
            for value, grad, total in ((model.bias, back, seen[2]), (model.weights, error * hidden, seen[3])):
                total += grad**2
                value -= rate * grad / np.sqrt(total)
            seen[4] += error**2
            model.offset -= rate * error / np.sqrt(seen[4])
    odds, languages = log_odds(model, texts)
    for i in range(len(LANGUAGES)):
        model.shifts[i] = best_threshold(odds[languages == i], labels[languages == i], odds, labels)
    return model


def best_threshold(odds: np.ndarray, labels: np.ndarray, all_odds: np.ndarray, all_labels: np.ndarray) -> float:
    """The middle of the widest gap among thresholds with the fewest errors; over all texts if one class is rare here."""
    if min(labels.sum(), (1 - labels).sum()) < 10:
        odds, labels = all_odds, all_labels
    order = np.argsort(odds, kind="stable")
    x = np.concatenate([[odds[order[0]] - 2], odds[order], [odds[order[-1]] + 2]])
    missed = np.concatenate([[0], np.cumsum(labels[order])])
    alarms = (1 - labels).sum() - np.concatenate([[0], np.cumsum(1 - labels[order])])
    errors = missed + alarms
    gap = np.where(errors == errors.min(), x[1:] - x[:-1], -1)
    at = int(gap.argmax())
    return float((x[at] + x[at + 1]) / 2)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int, longest: int
) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``per_class`` rows of each label, chosen by a hash of the id.

    Only texts of up to ``longest`` bytes are learned from, which bounds what reaches the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(learn_from)
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(2 * per_class).toArrow()
    return [bytes(t) for t in rows["text"].to_pylist()], rows["toxic"].to_numpy().astype(np.int64)


def toxicity_model(
    docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int = 2000, longest: int = 20_000
) -> Model:
    """Train on ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text) where ``learn_from`` holds.

    Documents without a label, labels without a document and null labels are left out; with labels of
    one class only, or none, every text gets the same score.
    """
    return train(*labelled_sample(docs, labels, learn_from, per_class, longest))


def toxicity_scores(
    spark: SparkSession, docs: DataFrame, model: Model, carried: dict[str, str] | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) to the ``carried`` columns (by default doc_id) of every document.

    A null text scores like an empty one: the prior of a text without words.  Repeated rows score alike.
    """
    shared = spark.sparkContext.broadcast(model)
    return map_texts(docs, carried or {"doc_id": "doc_id"}, text_col, "score DOUBLE", lambda texts: [score(shared.value, texts)])
