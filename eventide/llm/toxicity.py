"""Toxicity scores from a string-kernel support vector machine.

The kernel compares words by the character subsequences that they share. A subsequence of four
characters may skip up to two others, each skip at a discount, so ``id*iot`` and ``idioot``
stay close to ``idiot``. The machine works on Nystroem features: similarities to a few hundred
landmark words, whitened by the landmarks' own kernel matrix. Since the kernel is an explicit
sum over subsequences, the trained machine folds into one weight per subsequence, and a word's
score is a sum of table entries.

A text is as toxic as its worst word: sentences are labelled through their document, and the
words that explain the toxic labels serve as positive examples. Runs of at least three
one-letter words (``s c u m``) also count as one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.columns import held_out
from eventide.llm.text_blocks import LOWER, span_hashes, text_blocks, word_bounds
from eventide.session import materialize, table_path

LENGTH = 4
MAX_SKIPS = 2
SKIP_WEIGHT = 0.5
PATTERNS = [(*steps, SKIP_WEIGHT ** (steps[-1] - LENGTH + 1))
            for steps in combinations(range(1, LENGTH + MAX_SKIPS), LENGTH - 1)]

# Character classes: 0 the word's edge, 1-26 letters, 27-30 other letters, 31 anything else.
# Lead bytes of multi-byte characters are dropped; the bytes that follow tell the letter.
_DROP = 255
CLASSES = np.full(256, 31, np.uint8)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:192] = 27 + np.arange(64) % 4
CLASSES[192:] = _DROP


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by subsequence, and the logistic curve from a text's worst word to its score."""

    subsequences: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << 5 * LENGTH, np.float32)
        out[self.subsequences] = self.weights
        return out


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all words, each word between two edges, and the word of each."""
    sizes = ends - starts + 2
    firsts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word)) - np.repeat(firsts - starts + 1, sizes)
    classes = CLASSES[data[np.clip(at, 0, max(len(data) - 1, 0))]]
    classes[firsts] = 0
    classes[firsts + sizes - 1] = 0
    kept = classes != _DROP
    return classes[kept].astype(np.int32), word[kept]


def _subsequences(classes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each skip pattern: starting characters, subsequence numbers, weight. Digits and
    symbols are only ever skipped."""
    letter = classes != 31
    for a, b, c, weight in PATTERNS:
        n = len(classes) - c
        if n <= 0:
            continue
        at = np.flatnonzero((word[c:] == word[:n]) & letter[:n] & letter[a:n + a] & letter[b:n + b] & letter[c:])
        yield at, classes[at] << 15 | classes[at + a] << 10 | classes[at + b] << 5 | classes[at + c], weight


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Weighted sum of each word's subsequences, over the length of its kernel vector."""
    classes, word = _characters(data, starts, ends)
    out = np.zeros(len(classes), np.float32)
    for at, numbers, weight in _subsequences(classes, word):
        out[at] += weight * table[numbers]
    return np.bincount(word, out, len(starts)) / _norms(word, len(starts))


def _norms(word: np.ndarray, words: int) -> np.ndarray:
    """Length of each word's kernel vector, taking its subsequences as distinct."""
    sizes = np.bincount(word, minlength=words)
    return np.sqrt(np.maximum(sum(w * w * np.maximum(sizes - c, 0) for _, _, c, w in PATTERNS), 1e-9))


def worst_words(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The highest word score of each text; 0 at least, so also for texts without words."""
    out = np.zeros(len(column))
    for first, offsets, data in text_blocks(column):
        data = LOWER[data]
        starts, ends, firsts = word_bounds(offsets, data)
        if not len(starts):
            continue
        _, example, index = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        scores = word_scores(data, starts[example], ends[example], table)[index]
        rows = np.flatnonzero(np.diff(firsts))
        out[first + rows] = np.maximum(0, np.maximum.reduceat(scores, firsts[rows]))
        for row, text in _spelled_out(starts, ends, firsts, data):
            scores = word_scores(text, np.zeros(1, np.int64), np.full(1, len(text)), table)
            out[first + row] = max(out[first + row], scores[0])
    return out


def _spelled_out(starts, ends, firsts, data) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of three or more one-byte words within a document, joined."""
    single = np.concatenate([[0], (ends - starts == 1) & (CLASSES[data[starts]] <= 26), [0]]).astype(np.int8)
    edges = np.diff(single)
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        if b - a < 3:
            continue
        while a < b:
            row = int(np.searchsorted(firsts, a, "right")) - 1
            end = min(b, int(firsts[row + 1]))
            if end - a >= 3:
                yield row, data[starts[a:end]]
            a = end


def _packed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends


def _dense(words: list[str], numbers: np.ndarray) -> np.ndarray:
    """Kernel vectors of words over the subsequences ``numbers``."""
    classes, word = _characters(*_packed(words))
    out = np.zeros((len(words), len(numbers)), np.float32)
    for at, found, weight in _subsequences(classes, word):
        np.add.at(out, (word[at], np.searchsorted(numbers, found)), weight)
    return out / _norms(word, len(words))[:, None]


def _project(words: list[str], numbers: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Kernel vectors of words times ``directions`` (one row for each of ``numbers``)."""
    out = np.zeros((len(words), directions.shape[1]), np.float32)
    for k in range(0, len(words), 200):
        classes, word = _characters(*_packed(words[k:k + 200]))
        for at, found, weight in _subsequences(classes, word):
            place = np.minimum(np.searchsorted(numbers, found), len(numbers) - 1)
            hit = np.flatnonzero(numbers[place] == found)
            if len(hit):
                rows, firsts = np.unique(word[at[hit]], return_index=True)
                out[k + rows] += weight * np.add.reduceat(directions[place[hit]], firsts)
        out[k:k + 200] /= _norms(word, len(words[k:k + 200]))[:, None]
    return out


def _witnesses(words: list[str], toxic: np.ndarray, clean: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Words that explain toxic labels, and words that are fit as clean examples.

    A telling word has a beginning or a whole that toxic texts use far more often than chance
    allows. Quotations and wrong labels put some of its uses into clean texts, so a fifth of what
    chance would put there is allowed. Words in doubt are neither toxic nor clean examples.
    """
    stems: dict[str, list[int]] = {}
    for w, t, c in zip(words, toxic, clean, strict=True):
        for stem in {w[:4], w[:5], w + "$"}:
            seen = stems.setdefault(stem, [0, 0])
            seen[0] += t
            seen[1] += c
    needed = np.log(len(stems) + 1)

    def evidence(t: int, c: int) -> float:
        """Log-likelihood of these uses at their own toxic share over that at the common one."""
        return t * np.log(t / (t + c) / share) + (c * np.log(c / (t + c) / (1 - share)) if c else 0)

    telling = {s for s, (t, c) in stems.items() if len(s) >= 4 and t and c <= 0.2 * (1 - share) * (t + c) and evidence(t, c) > needed}
    told = np.array([bool({w[:4], w[:5], w + "$"} & telling) for w in words], bool)
    by_chance = (1 - share) * (toxic + clean)  # clean uses of a word that has no part in the labels
    bad = told & (clean <= 0.2 * by_chance)
    return bad, ~bad & (clean >= 0.5 * by_chance) & (~told | (clean > 2))


def _train_machine(features: np.ndarray, signs: np.ndarray, costs: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Primal linear machine with squared hinge loss, by Newton steps on the support vectors."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        active = signs * (features @ weights) < 1
        x, c = features[active], costs[active]
        new = np.linalg.solve((x.T * c) @ x + ridge * np.eye(x.shape[1]), (x.T * c) @ signs[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _fit_subsequences(words: list[str], toxic: np.ndarray, clean: np.ndarray, share: float, landmarks: int) -> tuple[np.ndarray, np.ndarray]:
    bad, good = _witnesses(words, toxic, clean, share)
    if not bad.any() or not good.any():
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    order = np.argsort(-(toxic + clean), kind="stable")
    positive, negative = order[bad[order]][:3000], order[good[order]]
    packed = _packed([words[i] for i in negative])
    marks = [words[i] for i in positive[:landmarks // 2]]
    table = np.zeros(1 << 5 * LENGTH, np.float32)
    for _, numbers, weight in _subsequences(*_characters(*_packed(marks))):
        table[numbers] += weight
    alike = negative[np.argsort(-word_scores(*packed, np.sqrt(table)), kind="stable")]  # clean words close to the toxic ones
    marks += [words[i] for i in alike[:landmarks - len(marks)]]
    numbers = np.unique(np.concatenate([n for _, n, _ in _subsequences(*_characters(*_packed(marks)))])).astype(np.int64)
    own = _dense(marks, numbers)
    values, vectors = np.linalg.eigh((own @ own.T).astype(np.float64))
    solid = values > 1e-4
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    directions = (own.T @ whiten).astype(np.float32)
    features = lambda index: np.hstack([_project([words[i] for i in index], numbers, directions), np.ones((len(index), 1))])
    positives, worth = features(positive), np.sqrt(toxic[positive])
    chosen = np.unique(np.concatenate([negative[:1000], alike[:2000]]))
    negatives = features(chosen)
    for _ in range(5):  # clean words that score too high join the examples
        signs = np.repeat([1.0, -1.0], [len(positive), len(chosen)])
        costs = np.concatenate([worth / worth.mean(), np.full(len(chosen), 4.0)])
        machine = _train_machine(np.concatenate([positives, negatives]), signs, costs)
        table[:] = 0
        table[numbers] = directions @ machine[:-1]
        scores = word_scores(*packed, table) + machine[-1]
        hard = np.argsort(-scores, kind="stable")[:2000]
        more = np.setdiff1d(negative[hard[scores[hard] > -0.9]], chosen)
        if not len(more):
            break
        chosen, negatives = np.concatenate([chosen, more]), np.concatenate([negatives, features(more)])
    return numbers, table[numbers]


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve with a slight pull towards doubt."""
    up, down = y.sum(), len(y) - y.sum()
    goal = np.where(y > 0, (up + 1) / (up + 2), 1 / (down + 2))
    beta, x = np.zeros(2), np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 0)), float(beta[1])


def fit_toxicity(labelled: DataFrame, max_words: int = 100_000, landmarks: int = 320) -> ToxicityModel:
    """Train on rows of (text, label 0 or 1), such as :func:`labelled_sample` draws.

    The ``max_words`` commonest words of each label are used. Rows with a null text
    or label don't count. Without both labels the model scores every text alike, by the share
    of toxic rows.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total, toxic = sum(counts.values()), counts.get(1, 0)
    none = np.zeros(0, np.int64), np.zeros(0, np.float32)
    if not toxic or toxic == total:
        share = (toxic + 0.5) / (total + 1)
        return ToxicityModel(*none, 0.0, float(np.log(share / (1 - share))))
    words = labelled.select("label", F.array_distinct(F.split(F.lower("text"), r"[ \t-\r]+")).alias("words"))
    # Copies of one text are one witness: texts with the same least word hash count once.
    words = words.select("label", "words", F.array_min(F.transform("words", lambda w: F.xxhash64(w))).alias("copies"))
    words = (words.select("label", "copies", F.explode("words").alias("word"))
             .where(F.length("word").between(1, 40)).distinct()
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    words = words.select("word", "toxic", "clean")
    rows = [*words.where("toxic > 0").orderBy(F.desc("toxic"), "word").limit(max_words).toLocalIterator(),
            *words.where("toxic = 0").orderBy(F.desc("clean"), "word").limit(max_words).toLocalIterator()]
    model = ToxicityModel(*_fit_subsequences(
        [r[0] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), toxic / total, landmarks), 1.0, 0.0)
    worst = labelled.select("text", "label").mapInArrow(_scorer(model, "text", raw=True), "label int, score double").toPandas()
    return ToxicityModel(model.subsequences, model.weights, *_fit_curve(worst["score"].to_numpy(), worst["label"].to_numpy()))


def _scorer(model: ToxicityModel, text: str, raw: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            worst = worst_words(batch.column(text), table)
            if not raw:
                worst = 1 / (1 + np.exp(-(model.slope * worst + model.shift)))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != text}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(worst, pa.float64())})

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score from 0 to 1) for each row; null and empty texts get the score of a text
    without any telling word. Other columns of ``docs`` play no part, whatever their names."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scorer(model, "text"), schema).withColumnRenamed("key", key)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, key: str = "doc_id") -> DataFrame:
    """(text, label) of about ``max_documents`` labelled documents, all of them if there are fewer.

    They are drawn by a hash of their keys, before their texts are read, so only the drawn keys travel
    and only the drawn texts are kept. Training costs the same at any size.
    """
    labels = labels.where(F.col("label").isNotNull())
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < (1 << 30) * min(1.0, max_documents / max(labels.count(), 1))
    return materialize(docs.select(key, "text").join(F.broadcast(labels.where(draw).select(key, "label")), key).select("text", "label"))


def toxicity_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled texts that may be learned from."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    return labelled_sample(spark.read.parquet(table_path(sf_dir, "documents")), labels.where(~held_out(3, 1)))


def toxicity_job(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    model = fit_toxicity(toxicity_labels(spark, sf_dir))
    scored = score_toxicity(spark.read.parquet(table_path(sf_dir, "documents")), model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
