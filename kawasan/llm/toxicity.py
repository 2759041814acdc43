"""Toxicity from two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models predict each byte of a word from the five before it, so an inflected
or misspelt expression is recognised by its stem.  Where a model has no count of
its own it backs off to one shared distribution, built from the pooled
continuation counts of both classes; a rare expression then weighs the same in
both and speaks for neither.

A word's evidence is its log-likelihood ratio per byte.  A text is judged by the
mean over all its words and by its most toxic words.  How much each weighs is
learned on texts that the counts did not see; then these are counted too.

The models grow with the variety of the texts.  Spark computes them, and they are
broadcast in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text, column, without
from kawasan.llm.decontamination import WORD_BYTES
from kawasan.session import materialize

ORDER = 6
DISCOUNT = 0.9
# Labelled texts on which the evidence is weighed.
WEIGHED = 20_000
STRONGEST = 8
REMEMBERED_WORDS = 300_000
# Byte sequences in one broadcast block, 16 bytes each.
BLOCK_ROWS = 1_000_000


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of ``ORDER`` bytes that end at each byte of the words, as
    numbers, and where each word starts.  A word is preceded and ended by a space."""
    pad = b" " * (ORDER - 1)
    joined = np.frombuffer(pad + (b" " + pad).join(words) + b" ", np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    code = np.zeros(len(joined) - ORDER + 1, np.uint64)
    for place in range(ORDER):
        code = (code << np.uint64(8)) | joined[place:place + len(code)]
    starts = np.cumsum(sizes) - sizes
    gaps = np.repeat(np.arange(len(words)) * (ORDER - 1), sizes)
    return code[np.arange(sizes.sum()) + gaps], starts


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How many texts' vocabularies hold each byte sequence, by class, for rows of
    (text, label, held): ``toxic`` and ``ordinary`` of all texts, and ``seen_toxic``
    and ``seen_ordinary`` of those not held back.

    Counts are summed within each slice of texts before they are shuffled.
    """
    names = ["gram", "toxic", "ordinary", "seen_toxic", "seen_ordinary"]

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 512):
                found: dict[tuple[int, int], list[bytes]] = {}
                for text, label, held in zip(*(values.to_pylist() for values in batch.slice(start, 512).columns)):
                    found.setdefault((label, 1 - held), []).extend(set((text or b"").translate(WORD_BYTES).split()))
                for (label, seen), words in found.items():
                    if words:
                        code, count = np.unique(grams(words)[0], return_counts=True)
                        shares = (label, 1 - label, label * seen, (1 - label) * seen)
                        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), *(pa.array(count * n) for n in shares)], names=names)

    rows = labelled.select(F.col("text").cast("binary"), F.col("label").cast("int"), F.col("held").cast("int"))
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names)) \
        .groupBy("gram").agg(*(F.sum(name).alias(name) for name in names[1:]))


def over_context(value: Column) -> Column:
    """A sum over the sequences, at most 256, that differ in their last byte only."""
    return F.sum(value).over(Window.partitionBy(F.shiftright("gram", 8)))


def shared_backoff(found: DataFrame, order: int) -> DataFrame:
    """(gram, backoff) of the last ``order`` bytes of distinct sequences: the
    probability of the last byte by the pooled continuation counts."""
    short = materialize(found.groupBy(F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    total = over_context(F.col("n"))
    own = short.select("gram", ((F.col("n") - DISCOUNT) / total).alias("own"), (DISCOUNT * over_context(F.lit(1)) / total).alias("left"))
    if order == 1:
        return own.select("gram", (F.col("own") + F.col("left") / 256).alias("backoff"))
    return with_backoff(own, short, order - 1).select("gram", (F.col("own") + F.col("left") * F.col("backoff")).alias("backoff"))


def with_backoff(rows: DataFrame, found: DataFrame, order: int) -> DataFrame:
    """Add to each sequence the backoff of its last ``order`` bytes, by the distinct sequences of ``found``."""
    lower = shared_backoff(found, order).withColumnRenamed("gram", "ending")
    return rows.withColumn("ending", F.col("gram").bitwiseAND((1 << 8 * order) - 1)).join(lower, "ending").drop("ending")


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio, unseen) from (gram, toxic, ordinary, backoff): the log-likelihood ratio,
    toxic over ordinary, of a sequence's last byte, and of any byte never counted
    after the same context, which differs only in what is left to the backoff."""
    rows = counts.where("toxic + ordinary > 0")
    columns = ["gram", "backoff"]
    for name in ("toxic", "ordinary"):
        total = over_context(F.col(name))
        kinds = over_context((F.col(name) > 0).cast("int"))
        columns += [F.when(total > 0, F.greatest(F.col(name) - DISCOUNT, F.lit(0)) / total).otherwise(0).alias(f"{name}_own"),
                    F.when(total > 0, DISCOUNT * kinds / total).otherwise(1).alias(f"{name}_left")]
    logs = [F.log(F.col(f"{name}_own") + F.col(f"{name}_left") * F.col("backoff")) for name in ("toxic", "ordinary")]
    return rows.select(*columns).select(
        "gram", (logs[0] - logs[1]).cast("float").alias("ratio"),
        (F.log("toxic_left") - F.log("ordinary_left")).cast("float").alias("unseen"))


class Evidence:
    """Log-likelihood ratios of words by one block of contexts.  Bytes after the
    contexts of other blocks count as 0, so the blocks' values add up."""

    def __init__(self, code: np.ndarray, ratio: np.ndarray, unseen: np.ndarray):
        rank = np.argsort(code)
        self.code, self.ratio = code[rank], ratio[rank]
        self.contexts, first = np.unique(self.code >> np.uint64(8), return_index=True)
        self.unseen = unseen[rank][first]

    def words(self, words: list[bytes]) -> np.ndarray:
        """Evidence of each word, per byte."""
        code, starts = grams(words)
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        near = np.minimum(np.searchsorted(self.contexts, code >> np.uint64(8)), len(self.contexts) - 1)
        value = np.where(self.code[at] == code, self.ratio[at],
                         np.where(self.contexts[near] == code >> np.uint64(8), self.unseen[near], 0))
        return np.add.reduceat(value, starts) / np.diff(np.append(starts, len(code)))

    def texts(self, texts: list[bytes | None], known: dict[bytes, float]) -> pa.Array:
        """The evidence of every word of each text; ``known`` remembers words."""
        split = [(text or b"").translate(WORD_BYTES).split() for text in texts]
        new = list({word for words in split for word in words if word not in known})
        if new:
            known.update(zip(new, self.words(new).tolist()))
        ends = np.cumsum([0, *map(len, split)])
        values = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.float32, ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def evidence_blocks(counts: DataFrame, block_rows: int) -> list[Broadcast]:
    """The log-likelihood ratios in broadcast blocks of about ``block_rows``
    sequences.  The driver holds one block at a time."""
    ratios = materialize(log_ratios(counts))
    blocks = max(1, -(-ratios.count() // block_rows))
    shared = []
    for number in range(blocks):
        table = ratios.where(F.pmod(F.xxhash64(F.shiftright("gram", 8)), F.lit(blocks)) == number).toPandas()
        if len(table):
            found = Evidence(table.gram.to_numpy().view(np.uint64), table.ratio.to_numpy(), table.unseen.to_numpy())
            shared.append(counts.sparkSession.sparkContext.broadcast(found))
    return shared


def with_evidence(rows: DataFrame, blocks: Sequence[Broadcast], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``evidence``, an array with one number per word.

    With several blocks the rows are stored between passes, so that a task never
    holds more than one of them.
    """
    def reader(block: Broadcast):
        def build():
            known: dict[bytes, float] = {}

            def read(texts):
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                return (block.value.texts(texts, known),)
            return read
        return build

    for number, block in enumerate(blocks):
        carried = keep if number == len(blocks) - 1 else list(dict.fromkeys([*keep, "text"]))
        if number == 0:
            rows = add_from_text(rows, reader(block), "evidence array<float>", carried)
        else:
            rows = add_from_text(materialize(rows), reader(block), "more array<float>", [*carried, "evidence"])
            rows = rows.select(*carried, F.zip_with("evidence", "more", lambda a, b: a + b).alias("evidence"))
    return rows


def features() -> list[Column]:
    """A text's mean evidence and that of its strongest words, 0 where it has fewer."""
    total = F.aggregate("evidence", F.lit(0.0), lambda total, value: total + value)
    top = F.slice(F.sort_array("evidence", asc=False), 1, STRONGEST)
    return [total / F.greatest(F.size("evidence"), F.lit(1)), top]


@dataclass
class Model:
    """Evidence in blocks and its weights, the last one being the constant."""

    blocks: list[Broadcast]
    weights: list[float]


def weigh(inputs: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression weights for the given inputs, and the constant."""
    mean, scale = inputs.mean(0), inputs.std(0) + 1e-6
    scaled = np.column_stack([(inputs - mean) / scale, np.ones(len(inputs))])
    weights = np.zeros(scaled.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (chance - toxic) + weights
        bend = (scaled.T * (chance * (1 - chance))) @ scaled + np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    plain = weights[:-1] / scale
    return [*plain.tolist(), float(weights[-1] - plain @ mean)]


def fit_toxicity(labelled: DataFrame, block_rows: int = BLOCK_ROWS, weighed: int = WEIGHED) -> Model | None:
    """Fit on rows of ``text`` and ``label`` (1 toxic, 0 ordinary).

    A quarter of the texts is held back at first: on at most about ``weighed`` of
    them the evidence of the others is weighed.  The evidence of the model comes
    from all texts.  Copies of a text fall on the same side.  Rows without a label
    or text are left out; ``None`` is returned unless both classes occur on both sides.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label in (0, 1)") \
        .withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    counts = materialize(gram_counts(rows))
    counts = materialize(with_backoff(counts, counts, ORDER - 1))
    seen = counts.select("gram", "backoff", F.col("seen_toxic").alias("toxic"), F.col("seen_ordinary").alias("ordinary"))
    sides = seen.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not all(sides):
        return None
    held = rows.where("held")
    held = held.where(F.rand(5) < min(1.0, weighed / max(1, held.count())))
    blocks = evidence_blocks(seen, block_rows)
    mean, top = features()
    found = with_evidence(held, blocks, ["label"]).select("label", mean.alias("mean"), top.alias("top")).collect()
    for block in blocks:
        block.destroy()
    toxic = np.array([row.label for row in found], float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    inputs = np.array([[row.mean, *row.top, *[0.0] * (STRONGEST - len(row.top))] for row in found])
    return Model(evidence_blocks(counts, block_rows), weigh(inputs, toxic))


def score_toxicity(docs: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``: the chance, 0 to 1, that a text is toxic.

    Null texts are scored like empty ones.  Without a model all texts score 0.
    An input column ``toxicity`` is replaced.
    """
    names = [name for name in without(docs, ["toxicity"]) if keep is None or name in keep]
    if model is None:
        return docs.select(*map(column, names), F.lit(0.0).alias("toxicity"))
    own = ["text" if name == "text" else f"own{i}" for i, name in enumerate(names)]
    rows = docs.select(*(column(name).alias(plain) for name, plain in zip(names, own)),
                       *([] if "text" in names else [F.col("text")]))
    mean, top = features()
    found = with_evidence(rows, model.blocks, own).select(*own, mean.alias("mean"), top.alias("top"))
    *strongest, constant = model.weights
    logit = F.lit(constant) + strongest[0] * F.col("mean")
    for place, weight in enumerate(strongest[1:]):
        logit += weight * F.coalesce(F.get("top", F.lit(place)), F.lit(0.0))
    return found.select(*own, (1 / (1 + F.exp(-logit))).alias("toxicity")).toDF(*names, "toxicity")
