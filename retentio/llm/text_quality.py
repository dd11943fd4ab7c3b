"""Text quality from learned vectors of words and character n-grams.

Each word and each n-gram of characters inside a word is hashed to a vector.
A document is the average of its vectors, and a softmax layer on top gives
the probability of each class. Vectors and layer are trained together by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.sampling import bounded_sample, in_fold

SIZES = (2, 3)
#: Odd multipliers, one for each place of a character in its n-gram or word; longer words use them again from the start.
FACTORS = np.random.default_rng(21).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Stands for a word that only repeats the one before it, whichever it is.
REPEATED = np.uint64(1)
#: Longer texts are worked through in pieces of about this many characters, cut between words.
PIECE = 1 << 18


def pieces(codes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """`codes` cut at blanks into parts of about `length`; the blank at a cut belongs to both parts."""
    start = 0
    while len(codes) - start > length:
        blanks = np.flatnonzero(codes[start + length : start + 2 * length] == 32)
        end = start + length + (int(blanks[0]) if len(blanks) else length)
        yield codes[start : end + 1]
        start = end
    yield codes[start:]


def hashed_grams(text: str | None, buckets_log2: int) -> Iterator[np.ndarray]:
    """Buckets of all words and of all character n-grams inside words, ends of words counted as blanks, in pieces."""
    words = text.split() if text else []
    if not words:
        return
    shift, last = np.uint64(64 - buckets_log2), np.uint64(0)
    for codes in pieces(np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32), PIECE):
        blank = codes == 32
        codes = codes.astype(np.uint64)
        found = []
        for n in SIZES:
            if len(codes) >= n:
                grams = np.full(len(codes) - n + 1, n, dtype=np.uint64)
                inside = np.ones(len(grams), dtype=bool)
                for i in range(n):
                    grams += codes[i : len(grams) + i] * FACTORS[i]
                    if 0 < i < n - 1:
                        inside &= ~blank[i : len(grams) + i]
                found.append(grams[inside])
        starts = ~blank & np.append(True, blank[:-1])
        if starts.any():
            place = np.arange(len(codes)) - np.maximum.accumulate(np.where(starts, np.arange(len(codes)), 0))
            letters = np.where(blank, np.uint64(0), codes * FACTORS[place % len(FACTORS)])
            words = np.add.reduceat(letters, np.flatnonzero(starts))
            found.append(np.where(words == np.append(last, words[:-1]), REPEATED, words))
            last = words[-1]
        grams = np.concatenate([*found, np.zeros(0, np.uint64)])
        yield ((grams ^ (grams >> np.uint64(31))) * FACTORS[-1] >> shift).astype(np.int64)


@dataclass
class QualityModel:
    """weights: what each bucket adds to each class's logit, which is its vector times the output layer."""

    classes: list
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        """Probability of each class; texts without words get that of the bias alone."""
        total, count = np.zeros(len(self.classes)), 0
        for grams in hashed_grams(text, len(self.weights).bit_length() - 1):
            total += self.weights[grams].sum(0, dtype=float)
            count += len(grams)
        return softmax(self.bias + total / max(1, count))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities from logits."""
    powers = np.exp(logits - logits.max())
    return powers / powers.sum()


def train_quality(
    texts: list[str], labels: list, dimensions: int = 12, buckets_log2: int = 17, epochs: int = 8, rate: float = 1.0, seed: int = 5
) -> QualityModel:
    """Learn bucket vectors and the output layer from labelled texts, which are visited in random order.

    The step size falls linearly to zero. A single class gets probability 1
    everywhere; without any text there is no class.
    """
    classes = sorted(set(labels))
    documents = []
    for text, label in zip(texts, labels, strict=True):
        grams = list(hashed_grams(text, buckets_log2))
        if grams:
            ids, counts = np.unique(np.concatenate(grams), return_counts=True)
            documents.append((ids.astype(np.int32), (counts / counts.sum()).astype(np.float32), classes.index(label)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << buckets_log2, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    steps = epochs * len(documents)
    for step, i in enumerate(np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)]) if documents else []):
        ids, shares, label = documents[i]
        hidden = shares @ vectors[ids]
        error = softmax(hidden @ output + bias)
        error[label] -= 1
        error *= rate * (1 - step / steps)
        vectors[ids] -= np.outer(shares, output @ error)
        output -= np.outer(hidden, error)
        bias -= error
    return QualityModel(classes, vectors @ output, bias)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 1500, longest: int = 20_000) -> QualityModel:
    """Train on a bounded sample: about `sample` labelled documents of either class, none over `longest` characters.

    `documents` has doc_id and text, `labels` doc_id and quality (0 or 1; other
    values and NULL are ignored).
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = bounded_sample(labels, "quality", "doc_id", sample)
    rows = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= longest)
        .join(F.broadcast(chosen), "doc_id")  # at most 4 x `sample` short rows
        .select("text", "quality")
        .orderBy("doc_id", "text")
        .limit(4 * sample)
        .toPandas()
    )
    return train_quality(rows["text"].tolist(), rows["quality"].tolist())


def quality_of(model: QualityModel):
    """A column function from text to the probability that it is good; one half where neither class could be learned."""
    good = model.classes.index(1) if 1 in model.classes else None

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        if good is None:
            return pd.Series([0.0 if model.classes else 0.5] * len(texts))
        return pd.Series([float(model.probabilities(text)[good]) for text in texts], dtype=float)

    return judge


def score_quality(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Quality of every document of `folder`, learned from three quarters of the labelled ones.

    One row for each row of documents: doc_id, held_out (its label was not
    used for training), score and predicted (1 from `least` on). NULL and
    empty texts get the score of a text without words. Repeated rows are
    scored alike.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    judge = quality_of(fit_quality(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), judge("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
