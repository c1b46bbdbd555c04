"""A quality classifier on learned subword vectors.

Words and their character n-grams are hashed to vectors, and so is each word n-gram that says a
word again, whichever word it is; a document is the average of the vectors of all its features,
and a softmax layer on that average gives the class. Vectors and layer are
learned together by stochastic gradient descent on a bounded sample of labelled documents.

Since the output layer is linear, a trained model needs only one number for each hashed feature to
score a document: the difference its vector makes to the two classes.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordhash import mix

BUCKETS = 1 << 18
CACHED_WORDS = 200_000
# A word said again 1 to 4 words later is one of these features, counted as often as a usual
# word has features of its own.
REPEATS = [zlib.crc32(b"again %d" % lag) % BUCKETS for lag in (1, 2, 3, 4)]
REPEAT_TIMES = 10


@dataclass(frozen=True)
class QualityModel:
    """``pull[i]`` is what feature ``i`` adds to the log odds of good quality; 0 without training."""

    pull: np.ndarray


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ids of the words' features, and the place of the word that each belongs to.

    A word's features are itself and its character 3- to 5-grams, with ``<`` and ``>`` as ends,
    however long it is.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    raw = np.frombuffer(b"".join([b"<%b>" % word for word in words]), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(raw))  # bytes to the word's end
    ids, owners = [_crcs(words) % BUCKETS], [np.arange(len(words))]
    grams = raw
    for n in range(2, 6):
        grams = grams[:-1] * np.uint64(256) + raw[n - 1 :]
        if n >= 3:
            whole = left[: len(grams)] >= n
            ids.append((mix(grams[whole] * np.uint64(8) + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(owner[: len(grams)][whole])
    return np.concatenate(ids), np.concatenate(owners)


def _crcs(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def repeats(numbers: np.ndarray) -> np.ndarray:
    """How often a word is the same as the one 1, 2, 3 and 4 words before, times its weight.

    Words are given as numbers, the same for equal words.
    """
    return REPEAT_TIMES * np.array([np.count_nonzero(numbers[lag:] == numbers[:-lag]) for lag in range(1, len(REPEATS) + 1)])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    per_class: int = 1200,
    longest: int = 100_000,
    dim: int = 8,
    epochs: int = 5,
    rate: float = 0.5,
) -> QualityModel:
    """Learn from up to ``per_class`` documents of each label in ``labels`` (doc_id, quality).

    The sample is bounded: texts of up to ``longest`` bytes, those first by a hash of their id.
    ``learn`` is a condition on ``doc_id`` that says which rows may be learned from. Null labels
    and texts are left out. Without examples of both labels the model scores 0.5 everywhere.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    if learn is not None:
        marked = marked.where(learn)
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("quality") == label).join(
            docs.where(F.octet_length("text") <= longest).select("doc_id"), "doc_id", "left_semi"
        ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sorted((r.doc_id, r.quality, bytes(r.text)) for r in sample.where("text is not null").collect())
    return fit([(text, label) for _, label, text in rows], dim, epochs, rate)


def fit(examples: list[tuple[bytes, int]], dim: int = 8, epochs: int = 5, rate: float = 0.5) -> QualityModel:
    """Stochastic gradient descent over ``examples``; both labels weigh the same in total."""
    counts = Counter(label for _, label in examples)
    if len(counts) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32))
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer = np.zeros((2, dim), np.float32)
    documents = []
    for text, label in examples:
        words = text.split()
        ids = np.concatenate([word_features(words)[0], np.repeat(REPEATS, repeats(_crcs(words)))])
        found, times = np.unique(ids, return_counts=True)
        documents.append((found, (times / max(1, len(ids))).astype(np.float32), label))
    steps, step = epochs * len(documents), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            ids, share, label = documents[i]
            hidden = share @ vectors[ids]
            odds = layer @ hidden
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[label] -= 1
            error *= rate * (1 - step / steps) * len(documents) / (2 * counts[label])
            back = error @ layer
            layer -= np.outer(error, hidden)
            # Features share the step by their share in the document, scaled up to be felt.
            vectors[ids] -= np.outer(np.minimum(share * 50, 1), back)
            step += 1
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every row's whole text: doc_id, score (0 to 1, higher is better), predicted (0 or 1).

    Empty and null texts have no features and score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per feature bucket: 1 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[bytes, int] = {}  # a word's place in the arrays of its features' sum and count
        pulls, sizes = np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            scores = []
            for start in range(0, batch.num_rows, 256):
                texts = [(text.as_py() or b"").split() for text in batch.column(1).slice(start, 256)]
                if len(known) > CACHED_WORDS:
                    known, pulls, sizes = {}, pulls[:0], sizes[:0]
                new = list(set(chain.from_iterable(texts)).difference(known))
                ids, owners = word_features(new)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                pulls = np.append(pulls, np.bincount(owners, model.pull[ids], len(new)))
                sizes = np.append(sizes, np.bincount(owners, minlength=len(new)))
                for words in texts:
                    own = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    again = repeats(own)
                    pull = pulls[own].sum() + again @ model.pull[REPEATS]
                    scores.append(1 / (1 + np.exp(-np.clip(pull / max(1, sizes[own].sum() + again.sum()), -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
