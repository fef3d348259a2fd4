"""Token log-probabilities from corpus counts and a log-bilinear neural model.

Words fall into classes: the most frequent words have one each, the others share classes by their
ending.  A log-bilinear model predicts the class of a token from the two classes before it: their
vectors, each through its own matrix, add up to a predicted vector, and a class's score is its product
with that vector plus a bias.  Within a class, a word's probability follows its count in the corpus.
Together these are normalised over all words, unseen ones included.

Counts and model both learn from every training document.  Counting is a shuffle; the model is
trained by noise-contrastive estimation in each task over its own documents, and the tasks' models are
averaged in proportion to their tokens, over several rounds on separate parts of the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import Index, map_texts, slices
from logsift.sources.sinks import publish

#: The token after each text's last word; no word can hold white space.
END = b"\n"
#: Classes of single frequent words, and classes shared by ending.
SINGLE, SHARED = 256, 256
CLASSES, WIDTH = SINGLE + SHARED, 16
#: At most so many frequent words are known to every task; the others' counts are joined.
FREQUENT = 100_000
#: Distinct words a task counts before it passes its counts on.
COUNTED = 400_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


@dataclass
class Model:
    """Context vectors, a matrix per context place, output vectors and biases, as one flat vector of values."""

    values: np.ndarray

    SIZES = (CLASSES * WIDTH, 2 * WIDTH * WIDTH, CLASSES * WIDTH, CLASSES)

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        r, c, q, b = np.split(self.values, np.cumsum(self.SIZES)[:-1])
        return r.reshape(CLASSES, WIDTH), c.reshape(2, WIDTH, WIDTH), q.reshape(CLASSES, WIDTH), b

    @classmethod
    def start(cls, noise: np.ndarray, seed: int = 11) -> Model:
        """Small random vectors; biases that give each class its share of the corpus."""
        rng = np.random.default_rng(seed)
        mix = np.stack([np.eye(WIDTH), np.eye(WIDTH)])
        vectors = rng.normal(0, 0.1, (2, CLASSES * WIDTH))
        return cls(np.concatenate([vectors[0], mix.ravel(), vectors[1], np.log(noise)]))

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """What the class two before and the class just before add to each class's normalised log-probability's numerator."""
        r, c, q, b = self.parts()
        return (r @ c[0] @ q.T).astype(np.float32), (r @ c[1] @ q.T + b).astype(np.float32)


def log_totals(two_before: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log of the sum over classes of exp(score), for every pair of context classes."""
    shift_a, shift_b = two_before.max(axis=1), before.max(axis=1)
    total = np.exp(two_before - shift_a[:, None]) @ np.exp(before - shift_b[:, None]).T
    return (np.log(np.maximum(total, 1e-37)) + shift_a[:, None] + shift_b[None, :]).astype(np.float32)


def scatter(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(rows, s, CLASSES) for s in steps.T], axis=1)


def train(model: Model, classes: np.ndarray, noise: np.ndarray, seen: np.ndarray, rng: np.random.Generator, samples: int = 64, batch: int = 4096, rate: float = 0.05) -> None:
    """One pass of noise-contrastive estimation over a run of class numbers; ``seen`` holds Adagrad's sums.

    All tokens of a batch are told apart from the same ``samples`` draws of the noise distribution.
    """
    r, c, q, b = model.parts()
    log_noise = np.log(samples * noise)
    for start in range(2, len(classes), batch):
        w = classes[start : start + batch]
        first, second = classes[start - 2 : start - 2 + len(w)], classes[start - 1 : start - 1 + len(w)]
        a1, a2 = r[first], r[second]
        h = a1 @ c[0] + a2 @ c[1]
        drawn = rng.choice(CLASSES, samples, p=noise)
        own = 1 / (1 + np.exp(-np.clip((h * q[w]).sum(axis=1) + b[w] - log_noise[w], -30, 30))) - 1
        other = 1 / (1 + np.exp(-np.clip(h @ q[drawn].T + b[drawn] - log_noise[drawn], -30, 30)))
        back = own[:, None] * q[w] + other @ q[drawn]
        dq = scatter(w, own[:, None] * h) + scatter(drawn, other.T @ h)
        db = np.bincount(w, own, CLASSES) + np.bincount(drawn, other.sum(axis=0), CLASSES)
        dr = scatter(first, back @ c[0].T) + scatter(second, back @ c[1].T)
        grad = np.concatenate([dr.ravel(), (a1.T @ back).ravel(), (a2.T @ back).ravel(), dq.ravel(), db]) / len(w)
        seen += grad**2
        model.values -= rate * grad / np.sqrt(seen)


class Classes:
    """Class numbers of words: frequent ones have their own, the others go by their last two bytes."""

    def __init__(self, single: list[bytes]) -> None:
        self.single = {w: i for i, w in enumerate(single)}

    def __call__(self, word: bytes) -> int:
        own = self.single.get(word)
        return SINGLE + zlib.crc32(word[-2:]) % SHARED if own is None else own


def count_tokens(spark: SparkSession, docs: DataFrame, text_col: str) -> DataFrame:
    """Stored (token BINARY, n BIGINT) over all texts; tasks add up their own tokens before the shuffle."""

    def count(batches):
        def rows(counts):
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["token", "n"])

        counts = Counter()
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                for text in batch.column(0).slice(start, stop - start).to_pylist():
                    counts.update(tokens(text))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return publish(spark, texts.mapInArrow(count, "token BINARY, n BIGINT").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")


def frequent_words(counts: DataFrame, limit: int = FREQUENT) -> dict[bytes, int]:
    """All words above the lowest count that no more than ``limit`` words reach, most frequent first.

    Counts are first tallied in steps of an eighth of a doubling, a few hundred at most.
    """
    step = F.floor(F.log2("n") * 8).cast("int")
    tally = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()
    total, least = 0, None
    for row in sorted(tally, reverse=True):
        total += row.words
        if total > limit:
            break
        least = row.step
    if least is None:
        return {}
    rows = counts.where(step >= least).toArrow()
    return dict(sorted(zip(map(bytes, rows["token"].to_pylist()), rows["n"].to_pylist()), key=lambda r: (-r[1], r[0])))


def class_sizes(counts: DataFrame, classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words of every class."""

    def add(batches):
        totals = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            own = np.fromiter(map(classes, batch.column(0).to_pylist()), np.int64, batch.num_rows)
            np.add.at(totals[0], own, batch.column(1).to_numpy())
            totals[1] += np.bincount(own, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, totals)], names=["class", "n", "words"])

    out = np.zeros((2, CLASSES), np.int64)
    for row in counts.mapInArrow(add, "class INT, n BIGINT, words BIGINT").groupBy("class").agg(F.sum("n"), F.sum("words")).collect():
        out[:, row[0]] = row[1:]
    return out[0], out[1]


def train_everywhere(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, classes: Classes, sizes: np.ndarray, rounds: int) -> Model:
    """Average the models that tasks train from a common start, round by round over parts of the corpus."""
    noise = (sizes + 1.0) / (sizes + 1.0).sum()
    model = Model.start(noise)
    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(rounds)).alias("round"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((model.values, classes, noise))

        def fit(batches, shared=shared):
            values, classes, noise = shared.value
            own, seen, learned, rng = Model(values.copy()), np.full(len(values), 1e-4), 0, np.random.default_rng(5)
            for batch in batches:
                for start, stop in slices(batch.column(0)):
                    index = Index()
                    run = index.numbers([END, END, *(w for t in batch.column(0).slice(start, stop - start).to_pylist() for w in tokens(t))])
                    train(own, np.fromiter(map(classes, index), np.int64, len(index))[run], noise, seen, rng)
                    learned += len(run) - 2
            if learned:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(values)), pa.int32()), pa.array(own.values * learned), pa.array(np.full(len(values), learned))],
                    names=["place", "value", "tokens"],
                )

        parts = texts.where(F.col("round") == turn).select("text").mapInArrow(fit, "place INT, value DOUBLE, tokens BIGINT")
        for place, value in parts.groupBy("place").agg(F.sum("value") / F.sum("tokens")).collect():
            model.values[place] = value
    return model


def token_scores(
    spark: SparkSession, docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2
) -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where ``learn_from`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score): ``base_score`` from add-one
    word counts alone, ``score`` from the model.  Null and empty texts are one end token; repeated rows
    count and score each time; with nothing to learn from, all words are unseen.
    """
    learned = docs.where(learn_from)
    counts = count_tokens(spark, learned, text_col)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts)
    classes = Classes([END, *(w for w in frequent if w != END)][:SINGLE])
    sizes, words = class_sizes(counts, classes)
    model = train_everywhere(spark, learned, id_col, text_col, classes, sizes, rounds)
    known = {w: np.log10(n + 1) for w, n in frequent.items()}
    shared = spark.sparkContext.broadcast((classes, known, np.log10(sizes + words + 1.0), *model.scores()))

    def each(texts: list[bytes]) -> tuple:
        classes, known, within, two_before, before = shared.value
        totals = context_totals(two_before, before)
        index = Index()
        runs = [index.numbers(tokens(t)) for t in texts]
        names = list(index)
        own_class = np.fromiter(map(classes, names), np.int64, len(names))
        count = np.array([known.get(w, np.nan) for w in names])
        n_known, counted, neural, rare = [], [], [], []
        for run in runs:
            w = own_class[run]
            context = np.concatenate([[0, 0], w])  # class 0 is the end of the text before
            first, second = context[:-2], context[1:-1]
            log_p = two_before[first, w] + before[second, w] - totals[first, second]
            neural.append(float(log_p.sum(dtype=np.float64) / np.log(10) - within[w].sum()))
            c = count[run]
            missing = np.isnan(c)
            n_known.append(int(len(c) - missing.sum()))
            counted.append(float(np.where(missing, 0, c).sum()))
            rare.append([names[i] for i in run[missing]])
        return [len(r) for r in runs], n_known, counted, neural, rare

    scored = map_texts(docs, {"doc_id": id_col}, text_col, "n_tokens BIGINT, known BIGINT, counted DOUBLE, neural DOUBLE, rare ARRAY<BINARY>", each)
    scored = publish(spark, scored.withColumn("row", F.monotonically_increasing_id()), "token-scores")
    rest = (
        scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    )
    log_counts = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (log_counts + F.col("neural")).alias("score"),
    )


_totals: dict[int, np.ndarray] = {}


def context_totals(two_before: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``log_totals`` of a model, computed once per worker for the model in use."""
    key = hash((two_before.tobytes(), before.tobytes()))
    if key not in _totals:
        _totals.clear()
        _totals[key] = log_totals(two_before, before)
    return _totals[key]
