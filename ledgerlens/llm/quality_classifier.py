"""Document quality learnt from preference pairs with the Bradley-Terry model.

A good document is preferred to a bad one with the probability 1 / (1 + exp(bad - good)) of their
scores. The scores are linear in features of the text, so learning them is logistic regression on
the differences of paired features, without an intercept. The limit is a quantile of the scores: the
share of bad documents among the examples falls below it.

Features are shares of bytes, words and neighbouring words, so they do not depend on a language or
on a text's length, and every one is counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import group_starts, id_or_marker, marker_to_null
from ledgerlens.llm.sequences import chunks, text_block, word_hashes
from ledgerlens.session import materialize

#: Examples that the weights are learnt from at most; of more, this many are drawn by hashed id.
MOST_EXAMPLES = 20_000
#: Bad examples that each good one is paired with.
PAIRS = 4
#: What the limit is mapped to, and how quickly scores move away from it.
LIMIT, SLOPE = 0.7, 1.0

_BYTES = np.arange(256)
_CLASSES = {
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": (_BYTES == 32) | (_BYTES == 9),
    "line": _BYTES == 10,
    "stop": np.isin(_BYTES, [44, 46, 59, 58]),
    "mark": np.isin(_BYTES, [33, 63]),
    "symbol": np.isin(_BYTES, list(b"#$%&*+<=>@\\^_`{|}~")),
    "bracket": np.isin(_BYTES, list(b"\"'()-/[]")),
}
FEATURES = [*_CLASSES, "again", "distinct", "odd_end", "no_letter", "long", "pairs", "filled"]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of FEATURES for every text; all 0 for a text without words."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    out = np.zeros((n, len(FEATURES)))
    for k, members in enumerate(_CLASSES.values()):
        out[:, k] = np.diff(np.append(0, np.cumsum(members[data]))[offsets]) / size
    words, owner, start, end = word_hashes(data, offsets)
    count = np.bincount(owner, minlength=n)
    share = lambda x: np.bincount(owner, x, n) / np.maximum(count, 1)
    same = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[: len(words)]
    order = np.lexsort((words, owner))
    first = group_starts(owner[order], words[order])
    letters = np.append(0, np.cumsum((_BYTES >= 128)[data] | ((_BYTES | 32) >= 97)[data] & ((_BYTES | 32) <= 122)[data]))
    pair = words[1:] * np.uint64(3) + words[:-1]
    pair_owner = owner[1:]
    pair, pair_owner = pair[owner[1:] == owner[:-1]], pair_owner[owner[1:] == owner[:-1]]
    by_pair = np.lexsort((pair, pair_owner))
    new_pair = group_starts(pair_owner[by_pair], pair[by_pair])
    columns = [
        share(same),
        np.bincount(owner[order], first, n) / np.maximum(count, 1) ** 0.75,
        share(~(letters[end] - letters[end - 1]).astype(bool)),
        share(letters[end] == letters[start]),
        share(end - start > 20),
        np.bincount(pair_owner[by_pair], new_pair, n) / np.maximum(count - 1, 1),
        (count > 0).astype(float),
    ]
    out[:, len(_CLASSES):] = np.stack(columns, axis=1)
    return out * (count > 0)[:, None]


def _features(batches: Iterator[pa.RecordBatch]):
    for b in batches:
        data, offsets = text_block(b["text"])
        for a, e in chunks(offsets):
            rows = text_features(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a])
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b["doc_id"].slice(a, e - a), values], ["doc_id", "features"])


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of the features, and the score at the limit."""

    weights: tuple[float, ...]
    limit: float


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3) -> PreferenceModel:
    """Learn from features of good and bad examples by Newton's method on the logistic loss of their pairs."""
    weights = np.zeros(features.shape[1])
    better, worse = features[good], features[~good]
    if not len(better) or not len(worse):
        return PreferenceModel(tuple(weights), -1.0)  # nothing to tell apart: every document passes
    spread = features.std(axis=0) + 1e-9
    draw = np.random.default_rng(0)
    rounds = max(pairs, -(-len(worse) // len(better)))
    one = np.tile(np.arange(len(better)), rounds)
    other = np.concatenate([draw.permutation(len(worse)) for _ in range(-(-len(one) // len(worse)))])[: len(one)]
    difference = (better[one] - worse[other]) / spread
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (p - 1) / len(p) + ridge * weights
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / len(p) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    weights /= spread
    scores = np.sort(features @ weights)
    at = int(round(len(worse) / len(features) * len(scores)))
    return PreferenceModel(tuple(weights.tolist()), float((scores[max(at - 1, 0)] + scores[min(at, len(scores) - 1)]) / 2))


def held_out() -> Column:
    """Whether a doc_id is kept for testing: a quarter of all are, by a checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row, written once for learning and scoring."""
    texts = docs.select(id_or_marker().alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(texts.mapInArrow(_features, "doc_id long, features array<double>"))


def draw_examples(labels: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """Labels (doc_id, quality 0 or 1) to learn from: all, or of more than ``most`` about that many drawn by hash.

    Null labels are left out. A document with several labels has the lowest.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    parts = 1_000_000
    taken = parts * most // max(most, known.count())
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < taken)


def _learn(features: DataFrame, examples: DataFrame) -> PreferenceModel:
    rows = features.join(examples, "doc_id").select("doc_id", "features", "quality").distinct().orderBy("quality", "features").collect()
    if not rows:
        return PreferenceModel((0.0,) * len(FEATURES), -1.0)
    return fit_preferences(np.array([r.features for r in rows]), np.array([r.quality == 1 for r in rows]))


def learn_quality(features: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> PreferenceModel:
    """Learn from the features of documents and the labels that ``draw_examples`` takes."""
    return _learn(features, draw_examples(labels, most))


def learn_quality_of_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> PreferenceModel:
    """As ``learn_quality``, from (doc_id, text): only documents that are examples have their features counted."""
    examples = draw_examples(labels, most)
    # about ``most`` ids, whatever the size of the corpus
    return _learn(document_features(docs.join(F.broadcast(examples.select("doc_id")), "doc_id", "left_semi")), examples)


def quality_score(raw: Column, model: PreferenceModel) -> Column:
    """Map a weighted sum of features to a score between 0 and 1, with the model's limit at LIMIT."""
    return 1 / (1 + F.exp(-SLOPE * (raw - model.limit) - float(np.log(LIMIT / (1 - LIMIT)))))


def score_quality(features: DataFrame, model: PreferenceModel) -> DataFrame:
    """(doc_id, score, predicted) per row; scores lie between 0 and 1, and predicted is 1 from LIMIT on.

    Null and empty texts have no features, and so the score of a document in which nothing is known
    for or against it. Rows may repeat and doc_id may be null.
    """
    terms = F.zip_with("features", F.array(*(F.lit(w) for w in model.weights)), lambda x, w: x * w)
    score = quality_score(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), model)
    return features.select(marker_to_null().alias("doc_id"), score.alias("score"), (score >= LIMIT).cast("int").alias("predicted"))


def is_good(text: Column, model: PreferenceModel) -> Column:
    """Whether a text's score reaches LIMIT, without a pass of its own over the documents."""
    weights = np.array(model.weights)

    def weigh(column: pa.Array) -> pa.Array:
        data, offsets = text_block(column)
        parts = [text_features(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a]) @ weights for a, e in chunks(offsets)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return quality_score(F.arrow_udf(weigh, "double")(text.cast("string")), model) >= LIMIT


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    features = document_features(spark.read.parquet(f"{folder}/documents.parquet"))
    model = learn_quality(features, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    return score_quality(features, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
