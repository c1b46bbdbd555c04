"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A sentence is toxic with a probability given by the words it holds; a document is toxic if at least
one of its sentences is (noisy-or: one minus the product of the sentences' chances of being clean).
Only documents have labels, so training spreads each document's error over its sentences in
proportion to how toxic each of them looks. A trained model thus also tells which sentences offend.

Words are runs of letters and digits in lower case, so that signs around an insult don't hide it.
Sentences end at ``.``, ``!``, ``?`` or a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordhash import BYTE_VALUES, LOWERED, mix, powers, text_slices

BUCKETS = 1 << 20
# A word's features are itself and its beginnings of these lengths in bytes, so that other endings
# of an insult are known too.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
# Bytes of words, ASCII capitals lowered; everything else in ASCII separates words.
_WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
FOLDED = np.where(_WORD_BYTES, LOWERED, ord(" ")).astype(np.uint8)
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class ToxicityModel:
    """The log odds that a sentence is toxic: ``base`` plus the ``weights`` of its different words."""

    weights: np.ndarray
    base: float


@dataclass(frozen=True)
class Sentences:
    """Sentences of some texts: each feature and its sentence, each sentence's text, start and end."""

    features: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(raw: np.ndarray, offsets: np.ndarray) -> Sentences:
    """The sentences of texts that lie one after the other in ``raw``, cut at ``offsets``.

    A word counts once a sentence, however often it is said.
    """
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(SENTENCE_ENDS[raw]) + 1]))
    letters = FOLDED[raw]
    solid = letters != ord(" ")
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = cuts[1:-1]
    first[inner] = solid[inner]
    places = np.flatnonzero(solid)
    heads = np.flatnonzero(first[places])
    sizes = np.diff(np.append(heads, len(places)))
    sentence = np.searchsorted(cuts, places[heads], "right") - 1
    # The hash of a word's first n bytes is the difference of two running sums.
    inside = np.arange(len(places)) - np.repeat(heads, sizes)
    values = BYTE_VALUES[letters[places]] * powers(int(inside.max(initial=0)) + 1)[inside]
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    beginning = lambda at, size: mix((sums[at + size] - sums[at]) ^ np.uint64(size << 32))
    whole = mix(sums[heads + sizes] - sums[heads])
    order = np.lexsort([whole, sentence])
    again = (np.diff(sentence[order]) == 0) & (np.diff(whole[order]) == 0)
    once = order[np.append(True, ~again)] if len(order) else order
    heads, sizes, sentence = heads[once], sizes[once], sentence[once]
    features, owners = [whole[once]], [sentence]
    for size in BEGINNINGS:
        long = sizes >= size
        features.append(beginning(heads[long], size))
        owners.append(sentence[long])
    ids = (np.concatenate(features) % np.uint64(BUCKETS)).astype(np.int64)
    return Sentences(ids, np.concatenate(owners), np.searchsorted(offsets, cuts[:-1], "right") - 1, cuts[:-1], cuts[1:])


def sentence_odds(found: Sentences, weights: np.ndarray, base: float) -> np.ndarray:
    """Log odds of each sentence, 30 at most; sentences without words are clean."""
    count = len(found.text)
    odds = base + np.bincount(found.sentence, weights[found.features], count)
    return np.where(np.bincount(found.sentence, minlength=count) > 0, np.minimum(odds, 30), -np.inf)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    per_class: int = 2000,
    longest: int = 100_000,
    epochs: int = 12,
) -> ToxicityModel:
    """Learn from up to ``per_class`` documents of each label in ``labels`` (doc_id, toxic).

    The sample is bounded: texts of up to ``longest`` bytes, those first by a hash of their id.
    ``learn`` is a condition on ``doc_id`` that says which rows may be learned from. Null labels
    and texts are left out. Without examples of both labels every text scores 0.
    """
    usable = docs.where(F.octet_length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    if learn is not None:
        marked = marked.where(learn)
    marked = marked.join(usable.select("doc_id"), "doc_id", "left_semi")
    first = lambda label: marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    rows = usable.join(F.broadcast(first(0).unionAll(first(1))), "doc_id").collect()
    return fit([(text, label) for _, text, label in sorted((r.doc_id, bytes(r.text), r.toxic) for r in rows)], epochs)


def fit(
    examples: list[tuple[bytes, int]], epochs: int = 12, rate: float = 1.0, decay: float = 1e-4, least: int = 3
) -> ToxicityModel:
    """Gradient descent on the documents' log likelihood under noisy-or; steps shrink by feature.

    Features of fewer than ``least`` examples teach nothing: they would only mark those documents.
    """
    weights, base = np.zeros(BUCKETS), -6.0
    if len({label for _, label in examples}) < 2:
        return ToxicityModel(weights.astype(np.float32), -np.inf)
    parts = [split_sentences(np.frombuffer(text, np.uint8), np.array([0, len(text)])) for text, _ in examples]
    told = np.bincount(np.concatenate([np.unique(part.features) for part in parts]), minlength=BUCKETS) >= least
    documents = []
    for part, (_, toxic) in zip(parts, examples, strict=True):
        known = told[part.features]
        spoken, sentence = np.unique(part.sentence, return_inverse=True)
        used, feature = np.unique(part.features[known], return_inverse=True)
        documents.append((used, feature, sentence[known], len(spoken), toxic))
    seen, seen_base = np.full(BUCKETS, 1e-2), 1.0
    random = np.random.default_rng(11)
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            used, feature, sentence, count, toxic = documents[i]
            odds = np.clip(base + np.bincount(sentence, weights[used][feature], count), -30, 30)
            chance = 1 / (1 + np.exp(-odds))
            clean = np.log1p(-chance).sum()
            # How the loss changes with each sentence's odds: a clean label blames every sentence
            # by its chance, a toxic one credits them, the less the surer it already is.
            slope = chance if not toxic else -chance * np.exp(clean) / max(-np.expm1(clean), 1e-12)
            step = np.bincount(feature, slope[sentence], len(used)) + decay * weights[used]
            seen[used] += step**2
            weights[used] -= rate * step / np.sqrt(seen[used])
            seen_base += slope.sum() ** 2
            base -= rate * slope.sum() / np.sqrt(seen_base)
    return ToxicityModel(weights.astype(np.float32), float(base))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row's whole text: doc_id, score (0 to 1), predicted (0 or 1), offending.

    ``offending`` lists the sentences that are toxic more likely than not, by their first byte in
    the UTF-8 text, the byte after their last, and their own score. Null, empty and wordless texts
    score 0. A row gets a result of its own even where it repeats another's doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per feature bucket: 4 MB
    spans = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, offending = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for start, raw, offsets in text_slices(batch.column(1)):
                found = split_sentences(raw, offsets)
                chance = 1 / (1 + np.exp(-sentence_odds(found, model.weights, model.base)))
                clean = np.bincount(found.text, np.log1p(-chance), len(offsets) - 1)
                scores[start : start + len(clean)] = -np.expm1(clean)
                for i in np.flatnonzero(chance >= 0.5):
                    text = found.text[i]
                    first, after = found.start[i] - offsets[text], found.end[i] - offsets[text]
                    offending[start + text].append({"first": first, "after": after, "score": chance[i]})
            columns = [batch.column(0), pa.array(scores), pa.array(offending, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "offending"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, " \
        "offending array<struct<first: bigint, after: bigint, score: double>>"
    scored = rows.mapInArrow(score, schema)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
