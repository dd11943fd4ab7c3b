"""Document toxicity by multiple-instance learning over sentences.

Labels exist for whole documents only. A document is toxic if at least one of
its sentences is, so sentence scores are combined by a noisy-or and the
sentence model is trained through that combination. Afterwards the same
sentence scores point at the offending sentences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.sampling import bounded_sample, in_fold

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

RESULT_TYPE = "score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass
class SentenceModel:
    """Word weights of the sentence score, and the chance that a document without such words is toxic."""

    weights: dict[str, float]
    bias: float
    leak: float

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Document score, and (start, end, score) of each sentence scoring at least one half."""
        if not text or self.weights.keys().isdisjoint(WORD.findall(text.lower())):
            return self.leak, []
        clean, found = 1.0 - self.leak, []
        for sentence in SENTENCE.finditer(text):
            known = self.weights.keys() & set(WORD.findall(sentence[0].lower()))
            if known:
                p = 1.0 / (1.0 + np.exp(-min(30.0, self.bias + sum(map(self.weights.get, known)))))
                clean *= 1.0 - p
                if p >= 0.5:
                    found.append((sentence.start(), sentence.end(), float(p)))
        return float(1.0 - clean), found


def train_sentence_model(
    texts: list[str], toxic: list[int], least_documents: int = 4, least_lift: float = 6.0, steps: int = 300
) -> SentenceModel:
    """Fit word weights so that the noisy-or of the sentence scores matches the document labels.

    Only words that occur in `least_documents` toxic documents and are
    `least_lift` times as frequent there as in clean ones get a weight.
    Without toxic or without clean documents nothing can be learned and every
    score is the share of toxic documents, kept under one half.
    """
    labels = np.asarray(toxic, dtype=float)
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()
    counts: dict[str, list[int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        for word in set(WORD.findall(text.lower())):
            counts.setdefault(word, [0, 0])[int(label)] += 1
    lift = (n_clean + 1) / (n_toxic + 1)
    words = sorted(w for w, (c, t) in counts.items() if t >= least_documents and (t + 0.5) / (c + 0.5) * lift >= least_lift)
    if not words or not n_clean:
        return SentenceModel({}, 0.0, min(0.4, float(n_toxic / max(1, len(labels)))))

    number = {w: i for i, w in enumerate(words)}
    sentence_of, word_of, document_of = [], [], []
    for document, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            known = number.keys() & set(WORD.findall(sentence.lower()))
            if known:
                sentence_of += [len(document_of)] * len(known)
                word_of += [number[w] for w in known]
                document_of.append(document)
    sentence_of, word_of, document_of = np.array(sentence_of), np.array(word_of), np.array(document_of)
    touched = np.zeros(len(labels), dtype=bool)
    touched[document_of] = True
    leak = float(np.clip(labels[~touched].mean() if (~touched).any() else 0.01, 1e-4, 0.4))

    values, mean, spread = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):  # Adam on the noisy-or likelihood with a small weight decay
        z = values[-1] + np.bincount(sentence_of, values[word_of], len(document_of))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.log1p(-leak) + np.bincount(document_of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))
        hit = np.maximum(1 - np.exp(clean), 1e-9)
        slope = p * (1 - labels / hit)[document_of]
        gradient = np.append(np.bincount(word_of, slope[sentence_of], len(words)), slope.sum()) + 0.05 * values
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({w: float(v) for w, v in zip(words, values, strict=False) if v > 0.05}, float(values[-1]), leak)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 6000, longest: int = 20_000) -> SentenceModel:
    """Train on a bounded sample: about `sample` toxic and `sample` clean labelled documents.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1; other
    values and NULL are ignored). Texts over `longest` characters are left out
    of the training sample only.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(labels, "toxic", "doc_id", sample)
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull() & (F.length("text") <= longest))
        .join(F.broadcast(chosen), "doc_id")  # at most 4 x `sample` short rows
        .select("text", "toxic")
        .limit(4 * sample)
        .toPandas()
    )
    return train_sentence_model(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_of(model: SentenceModel):
    """A column function from text to its toxicity score and offending sentences."""

    @F.pandas_udf(RESULT_TYPE)
    def judge(texts: pd.Series) -> pd.DataFrame:
        scored = [model.score(text) for text in texts]
        return pd.DataFrame({
            "score": [s for s, _ in scored],
            "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in found] for _, found in scored],
        })

    return judge


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of `folder`, learned from four fifths of the labelled ones.

    One row for each row of documents: doc_id, held_out (its label was not
    used for training), score, predicted, and the offending sentences as code
    point ranges. NULL and empty texts get the score of a text without any
    toxic word. Repeated rows are scored alike.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(documents, labels.where(~in_fold(F.col("doc_id"), 5, 0)))
    scored = documents.select("doc_id", toxicity_of(model)("text").alias("judged"))
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("judged.score").alias("score"),
        (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
        F.col("judged.sentences").alias("sentences"),
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, with all their columns, that score under one half. Trained on all labels."""
    model = fit_toxicity(documents, labels)
    return documents.where(toxicity_of(model)("text")["score"] < 0.5)
