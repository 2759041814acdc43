"""Name similarity scores and the exactness of candidate pruning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from kawasan.operators.resolve import candidate_pairs, score_against_names


def _words(rng: random.Random, n: int) -> list[str]:
    alphabet = "abcdeklmnprstu "
    out = []
    for _ in range(n):
        size = rng.randint(1, 14)
        out.append("".join(rng.choice(alphabet) for _ in range(size)).strip() or "a")
    return out


def test_few_texts_are_still_spread_over_all_tasks(spark):
    texts = spark.range(400).selectExpr("concat('bandung ', id) text")
    names = spark.createDataFrame([(0, "bandung")], "ord int, name string")
    pairs = candidate_pairs(texts, names, 80.0, partitions=8)
    assert pairs.select(F.spark_partition_id()).distinct().count() == 8
    above = score_against_names(texts, names, 88.0, only_above=True)
    every = score_against_names(texts, names, 88.0).where("score > 88")
    assert sorted(above.collect()) == sorted(every.collect()) != []
