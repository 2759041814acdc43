"""A quality classifier learned from trusted good texts and unlabelled web text.

Bad text comes in ever new kinds, so nothing is learned from examples of it.
The model sees positives (texts marked good), unlabelled texts of both kinds,
and the class prior, the share of good texts among all.  It minimises the
unbiased risk of that setting: bad text's risk is what remains of the
unlabelled risk after the good texts' share is taken off.  Where that remainder
turns negative, which only over-fitting can cause, the step climbs back.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text, rows_where

# Texts of either kind that the model is fitted on; all texts are scored.
SAMPLE = 16_000
ACCEPT = 0.3
HIDDEN, STEPS, BATCH, RATE = 24, 5000, 768, 0.01
DECAY = 1e-5
SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum()]


def profile(text: bytes | None) -> list[float]:
    """What a text looks like: its symbols, words, lines and repetitions."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), int, len(words)) if words else np.zeros(1, int)
    seen = Counter(words)
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    per_word = np.sqrt(np.append(counts[SYMBOLS], [counts[48:58].sum(), counts[65:91].sum()]) / n_words)
    return [*per_word, (counts[128:].sum() / max(1, len(text)))**0.5, np.log1p(len(words)), np.log1p(len(lines)),
            len(seen) / n_words, max(seen.values(), default=0) / n_words, len(seen) / n_words**0.5,
            sum(map(eq, words, words[1:])) / n_words, len(set(lines)) / n_lines, lengths.mean(), lengths.std(), (lengths <= 3).mean(), len(text) / n_words]


class Model:
    """A network of one hidden layer over standardised profiles."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7):
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        rng = np.random.default_rng(seed)
        width = unlabelled.shape[1]
        self.weights = [rng.normal(size=(width, HIDDEN)) / width**0.5, np.zeros(HIDDEN),
                        rng.normal(size=HIDDEN) * 0.1, np.zeros(1)]
        self.fit(self.standard(positive), self.standard(unlabelled), prior)

    def standard(self, profiles: np.ndarray) -> np.ndarray:
        return np.clip((profiles - self.mean) / self.scale, -6, 6)

    def fit(self, good: np.ndarray, mixed: np.ndarray, prior: float) -> None:
        rng = np.random.default_rng(11)
        is_good = np.arange(2 * BATCH) < BATCH
        moved, spread = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            both = np.concatenate([good[rng.integers(len(good), size=BATCH)], mixed[rng.integers(len(mixed), size=BATCH)]])
            hidden = np.tanh(both @ self.weights[0] + self.weights[1])
            margin = hidden @ self.weights[2] + self.weights[3]
            chance = 1 / (1 + np.exp(-margin))
            as_bad = np.logaddexp(0, margin)
            bad_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
            # Slopes of the logistic losses of calling a text bad, and good.
            bad_slope = np.where(is_good, -prior, 1) * chance / BATCH
            good_slope = np.where(is_good, prior, 0) * (chance - 1) / BATCH
            slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
            back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            slopes = [both.T @ back + DECAY * self.weights[0], back.sum(0),
                      hidden.T @ slope + DECAY * self.weights[2], slope.sum(keepdims=True)]
            rate = RATE * (1 - step / (STEPS + 1))
            for i, g in enumerate(slopes):
                moved[i] = 0.9 * moved[i] + 0.1 * g
                spread[i] = 0.999 * spread[i] + 0.001 * g**2
                self.weights[i] = self.weights[i] - rate * (moved[i] / (1 - 0.9**step)) / (
                    np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)

    def score(self, profiles: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self.standard(profiles) @ self.weights[0] + self.weights[1])
        return 1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3])))


def fit_quality(labelled: DataFrame, unlabelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit on texts with ``label`` 1 (good) and texts of any kind.

    The prior is the share of 1 among the rows that have a label and a text; at
    most about ``sample`` texts of either kind are drawn at random for the fit.
    Returns ``None`` if there are no good or no unlabelled texts.
    """
    known = labelled.where("label is not null and text is not null")
    good, total = known.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    every = unlabelled.where("text is not null").count()
    if not good or not every:
        return None

    def draw(texts: DataFrame, count: int) -> np.ndarray:
        drawn = texts.select("text").where(F.rand(11) < min(1.0, sample / count))
        rows = add_from_text(drawn, lambda: lambda part: ([profile(t) for t in part],), "profile array<double>", []).collect()
        return np.array([row.profile for row in rows]).reshape(len(rows), -1)

    positive, mixed = draw(known.where("label = 1"), good), draw(unlabelled.where("text is not null"), every)
    return Model(positive, mixed, good / total) if len(positive) and len(mixed) else None


def score_quality(docs: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``quality``: the chance, 0 to 1, that a text is good.

    Null texts are scored like empty ones.  Without a model all texts score 1,
    as nothing speaks against them.  An input column ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        def score(texts):
            if shared.value is None:
                return (np.ones(len(texts)),)
            return (shared.value.score(np.array([profile(text) for text in texts])),)
        return score

    return add_from_text(docs, build, "quality double", keep)


def keep_good(docs: DataFrame, model: Model | None, least: float = ACCEPT) -> DataFrame:
    """The documents whose quality is at least ``least``, with their own columns."""
    return rows_where(docs, lambda rows: score_quality(rows, model), F.col("quality") >= least)
