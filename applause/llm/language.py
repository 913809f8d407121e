"""Language identification from averaged subword embeddings.

A text is read as overlapping runs of 2 to 4 bytes of its letters. Each run is
hashed to an embedding; their average goes through a linear softmax. The model is
trained on the Spark driver by stochastic gradient descent in numpy, from at most
``SAMPLE`` labelled documents a language, picked by hash. What is collected is
their run counts, worked out by the executors over whole texts. All documents are
then scored in parallel; the fitted model, of fixed size per language, goes to
every task.

A part of the sample is kept from training. It sets the temperature that turns
scores into probabilities and the least score at which 99 of 100 answers are
right; weaker answers are marked ``rejected``.

Defined cases: a null text or one without a letter is ``und`` with score 0, as is
every text when no row has a label. Repeated rows get the same answer. Labels are
used for training only, never to predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE = 200
BITS = 15
SIZES = (2, 3, 4)
#: Bytes looked at together; longer texts are added up piece by piece.
PIECE = 1 << 20
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def run_counts(text: str) -> np.ndarray:
    """How often each hashed run of bytes occurs in the letters of a text."""
    letters = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()) + b" ", np.uint8)
    counts = np.zeros(1 << BITS, dtype=np.int64)
    for at in range(0, len(letters), PIECE):
        piece = letters[at : at + PIECE + max(SIZES) - 1].astype(np.uint32) + 1
        own = min(PIECE, len(letters) - at)
        hashed = np.zeros(len(piece), dtype=np.uint32)
        for size in range(1, max(SIZES) + 1):
            n = len(piece) - size + 1
            if n <= 0:
                break
            hashed = hashed[:n] * np.uint32(0x01000193) ^ piece[size - 1 :]
            if size in SIZES:
                mixed = hashed[:own] * np.uint32(0x9E3779B1)
                counts += np.bincount(mixed >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # embedding times softmax weights: a row for each run hash
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (counts @ self.weights[runs] / max(1, counts.sum()) + self.bias) / self.temperature
        raised = np.exp(logits - logits.max())
        return raised / raised.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = run_counts(text)
        runs = np.flatnonzero(counts)
        found = self.probabilities(runs, counts[runs])
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], width: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 0) -> Model:
    """Train on ``(language, runs, counts)`` samples; every fifth calibrates."""
    languages = sorted({x[0] for x in samples})
    if not languages:
        return Model([], np.zeros((1, 0)), np.zeros(0))
    chance = np.random.default_rng(seed)
    samples = [samples[i] for i in chance.permutation(len(samples))]
    held = samples[::5] if len(samples) >= 50 else []
    train = [x for i, x in enumerate(samples) if i % 5] if held else samples
    embedding = chance.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    output, bias = chance.normal(0, 0.1, (width, len(languages))), np.zeros(len(languages))
    at = {x: i for i, x in enumerate(languages)}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in chance.permutation(len(train)):
            language, runs, counts = train[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embedding[runs]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[at[language]] -= 1
            # An average over hundreds of runs moves each of them little; the step makes up for it.
            embedding[runs] -= np.outer(share, output @ error) * (step * min(len(runs), 200))
            output -= step * np.outer(mean, error)
            bias -= step * error
    model = Model(languages, embedding @ output, bias)
    return _calibrate(model, held, at) if held else model


def _calibrate(model: Model, held: list[tuple[str, np.ndarray, np.ndarray]], at: dict[str, int]) -> Model:
    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(model.probabilities(r, c)[at[x]] + 1e-12) for x, r, c in held)

    model.temperature = min((0.1, 0.2, 0.35, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    found = [(model.probabilities(r, c), at[x]) for x, r, c in held]
    scored = sorted(((p.max(), p.argmax() == x) for p, x in found), reverse=True)
    right = np.cumsum([ok for _, ok in scored]) / np.arange(1, len(scored) + 1)
    good = np.flatnonzero(right >= 0.99)
    model.least = float(scored[good[-1]][0]) if len(good) else 1.0
    return model


def train(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> Model:
    """Fit a model on up to ``sample`` documents for each ``lang`` among the ``usable`` rows."""
    order = Window.partitionBy("lang").orderBy("pick", "doc_id")
    labelled = docs.filter(usable & F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("pick"))
    picked = labelled.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= sample).select("doc_id", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [run_counts(x or "") for x in batch["text"]]
            runs = [np.flatnonzero(x) for x in counts]
            yield pd.DataFrame(
                {"lang": batch["lang"], "runs": [x.astype(np.int32) for x in runs], "counts": [c[r].astype(np.float32) for c, r in zip(counts, runs, strict=True)]}
            )

    rows = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text")).join(picked, ["doc_id", "lang"], "left_semi")
    found = rows.select("lang", "text").mapInPandas(count, "lang string, runs array<int>, counts array<float>").collect()
    samples = [(x.lang, np.array(x.runs), np.array(x.counts, np.float32)) for x in found if x.runs]
    return fit(sorted(samples, key=lambda x: (x[0], len(x[1]), float(x[2].sum()), x[1].tolist())))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.predict(x) for x in batch["text"]]
            score = np.array([x[1] for x in found])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": score, "rejected": score < max(fitted.least, 1e-9)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )
