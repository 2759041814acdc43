"""Language identification in two steps: the family first, then the language.

Texts are vectors of hashed letter sequences.  Linear support vector machines,
one for each pair, first tell language families apart; within the family,
others that were only shown its own languages separate the close relatives.
Each machine is fitted in its own task on a bounded sample.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text

# Languages by family, as ISO 639-1 codes.  A language not listed is its own family.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tk uz",
    "indo-aryan": "bn gu hi mr ne pa sd ur",
    "austronesian": "id jv ms su tl",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
# Texts of each language that the machines are fitted on.
PER_LANGUAGE = 1_000
WIDTH = 4096
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


def vector(text: bytes) -> np.ndarray:
    """Hashed pairs and triples of letters as a unit vector."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    pairs = letters[:-1] << np.uint32(8) | letters[1:]
    triples = pairs[:-1] << np.uint32(8) | letters[2:]
    code = np.concatenate([pairs, triples | np.uint32(1 << 24)]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(code, minlength=WIDTH)).astype(np.float32)
    return counts / max(1e-6, float(np.sqrt(counts @ counts)))


def fit_machine(vectors: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; ``side`` is 1 or -1."""
    inputs = np.column_stack([vectors, np.ones(len(vectors), np.float32)])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (inputs @ ahead))
        moved = ahead - 0.25 * (-2 * ((share * side * short) @ inputs) + penalty * ahead)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights


class Model:
    """Pairwise machines for families and for the languages of each family."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], np.ndarray]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(family(language), []).append(language)
        self.machines = machines

    def choose(self, names: list[str], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name with most won pairs for each row, ties by margin, and its confidence."""
        margin = np.zeros((len(vectors), len(names), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            weights = self.machines[a, b]
            margin[:, i, j] = vectors @ weights[:-1] + weights[-1]
            margin[:, j, i] = -margin[:, i, j]
        best = ((margin > 0).sum(2) + np.tanh(margin.sum(2)) / 2).argmax(1)
        own = margin[np.arange(len(vectors)), best]
        own[np.arange(len(vectors)), best] = np.inf
        return best, 1 / (1 + np.exp(-3 * np.minimum(own.min(1), 20)))

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        best, sure = self.choose(names, vectors)
        language = np.empty(len(vectors), object)
        for place, name in enumerate(names):
            rows = np.flatnonzero(best == place)
            if len(rows):
                inner, how_sure = self.choose(self.families[name], vectors[rows])
                language[rows] = np.array(self.families[name], object)[inner]
                sure[rows] *= how_sure
        return language, sure


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit on rows of ``text`` and ``lang``; about ``per_language`` random texts of each.

    Rows without a text or language are left out.  ``None`` if no row is left.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    duels = [("family", *pair) for pair in combinations(sorted(set(map(family, languages))), 2)]
    duels += [("language", a, b) for a, b in combinations(languages, 2) if family(a) == family(b)]
    if not duels:
        return Model(languages, {})

    def roles(language: str) -> list[str]:
        """The duels in which a language's texts take part, and their side."""
        names = {"family": family(language), "language": language}
        return [f"{place}:{1 if names[kind] == a else -1}" for place, (kind, a, b) in enumerate(duels)
                if names[kind] in (a, b)]

    share = F.create_map(*(F.lit(v) for name in languages for v in (name, min(1.0, per_language / counts[name]))))
    role = F.create_map(*(v for name in languages for v in (F.lit(name), F.array(*map(F.lit, roles(name))))))
    drawn = known.where(F.rand(3) < share[F.col("lang")]) \
        .select(F.col("text").cast("binary").alias("text"), F.explode(role[F.col("lang")]).alias("role")) \
        .select("text", F.split("role", ":")[0].cast("int").alias("pair"), F.split("role", ":")[1].cast("int").alias("side"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights = fit_machine(np.stack([vector(text) for text in rows.text]), rows.side.to_numpy(np.float32))
        return pd.DataFrame({"pair": [int(rows.pair.iloc[0])], "weights": [weights.astype(float)]})

    fitted = drawn.groupBy("pair").applyInPandas(fit, "pair int, weights array<double>").collect()
    machines = {(a, b): np.zeros(WIDTH + 1, np.float32) for _, a, b in duels}
    machines.update({duels[row.pair][1:]: np.array(row.weights, np.float32) for row in fitted})
    return Model(languages, machines)


def identify_languages(docs: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``language`` and ``confidence`` (0 to 1) from each whole text.

    A text that is null or has no letter is ``und`` with confidence 0, as is every
    text without a model.  Input columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        def identify(texts):
            language, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text.decode()))]
            for start in range(0, len(rows) if shared.value else 0, 512):
                part = rows[start:start + 512]
                language[part], sure[part] = shared.value.predict(np.stack([vector(texts[i]) for i in part]))
            return language, sure
        return identify

    return add_from_text(docs, build, "language string, confidence double", keep)
