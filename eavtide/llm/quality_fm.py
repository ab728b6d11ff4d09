"""Document quality by a factorisation machine.

Features are hashed words (relative frequencies), statistics of the text's
structure, and its length in buckets. The machine adds a weight per feature
and low-rank weights for all pairs of features. With the identity

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

a text is scored in time linear in its words. Training takes a bounded number
of labelled documents; scoring reads every whole text where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.words import folded_words, plain_words, word_hashes

WORD_BUCKETS = 1 << 14
GOOD_SCORE = 0.7
MAX_TRAINING_ROWS = 4_000
#: Rows seen in training, repeats counted: few rows are passed more often than many.
TRAINING_VISITS = 48_000

#: Structure statistics, in the order of ``structure``.
STATISTICS = (
    "no_words", "log_words", "word_length", "distinct_words", "most_common_word", "symbols", "pipes", "exclamations",
    "capitals", "digits", "punctuation", "repeated_lines", "line_words", "repeated_pairs", "marked_words",
)
_LENGTHS = 16
FEATURES = WORD_BUCKETS + len(STATISTICS) + _LENGTHS


def structure(text: bytes, hashes: np.ndarray) -> list[float]:
    """Statistics of a text, each of about unit range; ``hashes`` are those of its plain words."""
    size, n = max(1, len(text)), max(1, len(hashes))
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    _, counts = np.unique(hashes, return_counts=True)
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    words = text.split()
    return [
        float(len(hashes) == 0),
        np.log1p(len(hashes)) / 10,
        min(size / n / 10, 3.0),
        len(counts) / n,
        counts.max(initial=0) / n,
        10 * share(b"#*$%&<>"),
        10 * share(b"|"),
        10 * share(b"!"),
        share(bytes(range(65, 91))),
        5 * share(bytes(range(48, 58))),
        5 * share(b".,;:?'\"()-"),
        1 - len(set(lines)) / max(1, len(lines)),
        min(n / max(1, len(lines)) / 50, 3.0),
        1 - len(np.unique(pairs)) / max(1, len(pairs)),
        sum(not word[-1:].isalnum() and word[-1] < 128 for word in words) / n,
    ]


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features; a null text counts as an empty one."""
    text = text or b""
    plain = plain_words(text)
    buckets = (word_hashes(folded_words(text)) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    index, counts = np.unique(buckets, return_counts=True)
    statistics = structure(text, word_hashes(plain, len(plain)))
    length = min(_LENGTHS - 1, len(text).bit_length())
    where = np.concatenate([index, WORD_BUCKETS + np.arange(len(statistics)), [WORD_BUCKETS + len(statistics) + length]])
    values = np.concatenate([np.sqrt(counts / max(1, len(buckets))), statistics, [1.0]])
    return where, values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, where: np.ndarray, values: np.ndarray) -> float:
        paired = self.factors[where] * values[:, None]
        sums = paired.sum(0)
        return self.bias + self.weights[where] @ values + 0.5 * float(sums @ sums - (paired * paired).sum())

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text)), -30, 30))))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, visits: int = TRAINING_VISITS, seed: int = 7
) -> FactorisationMachine:
    """Fit by mini-batches with Adam on the logistic loss.

    The rarer label weighs more, up to threefold. Without rows every text
    scores one half.
    """
    random = np.random.default_rng(seed)
    parameters = np.zeros((FEATURES + 1, rank + 1))
    parameters[:-1, 1:] = random.normal(0, 0.01, (FEATURES, rank))
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    weight = np.where(labels == 1, 1.0, np.clip(share / (1 - share), 1 / 3, 3.0))
    epochs = int(np.clip(visits // max(1, len(rows)), 10, 60))
    step = 0
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs)
        shuffled = random.permutation(len(rows))
        for batch in np.array_split(shuffled, max(1, -(-len(rows) // 64))) if len(rows) else []:
            lengths = np.array([len(rows[i][0]) for i in batch])
            where = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])
            starts = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(batch)), lengths)
            taken = parameters[where]
            paired = taken[:, 1:] * x[:, None]
            sums = np.add.reduceat(paired, starts)
            squares = np.add.reduceat((paired * paired).sum(1), starts)
            margin = parameters[-1, 0] + np.add.reduceat(taken[:, 0] * x, starts) + 0.5 * ((sums**2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            slope = np.column_stack([x, x[:, None] * (sums[owner] - paired)]) * error[owner][:, None]
            touched, place = np.unique(where, return_inverse=True)
            gradient = np.column_stack([np.bincount(place, slope[:, k], len(touched)) for k in range(rank + 1)])
            touched = np.append(touched, FEATURES)
            gradient = np.vstack([gradient, [error.sum(), *[0.0] * rank]]) + 1e-5 * parameters[touched]
            step += 1
            mean[touched] = 0.9 * mean[touched] + 0.1 * gradient
            spread[touched] = 0.99 * spread[touched] + 0.01 * gradient**2
            corrected = mean[touched] / (1 - 0.9**step)
            parameters[touched] -= rate * corrected / (np.sqrt(spread[touched] / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(parameters[-1, 0]), parameters[:-1, 0].copy(), parameters[:-1, 1:].astype(np.float32))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit a machine on at most ``max_rows`` of ``labels`` (doc_id, quality), chosen by a hash of the id.

    Features are computed where the documents lie; only those of the chosen
    rows reach the Spark driver. Rows without an id or with a quality other
    than 0 and 1 are not used.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)

    @F.arrow_udf("struct<where:array<int>,x:array<float>>")
    def featurise(texts: pa.Array) -> pa.Array:
        made = [features(text) for text in texts.to_pylist()]
        kind = pa.struct([("where", pa.list_(pa.int32())), ("x", pa.list_(pa.float32()))])
        return pa.array([{"where": where, "x": x} for where, x in made], kind)

    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", featurise("text").alias("f"))
        .select("doc_id", "quality", "f.where", "f.x")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        .slice(0, max_rows)
    )
    pairs = [(np.asarray(w.values, np.int64), np.asarray(x.values, np.float64)) for w, x in zip(rows["where"], rows["x"], strict=True)]
    return fit(pairs, np.asarray(rows["quality"], np.float64))


def with_quality_score(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """Add ``name`` (0 to 1, higher: better) from the ``text`` of every row; all other columns stay.

    Null and empty texts are scored by their structure alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in texts.to_pylist()], pa.float64())

    return docs.withColumn(name, score(F.col("text").cast("binary")))
