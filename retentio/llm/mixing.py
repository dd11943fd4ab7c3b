"""Mixing documents to target domain weights with soft domain membership.

A classifier trained on a labelled table gives every document a posterior
over the domains. Each document gets a non-negative rate, how often training
should see it. The rates are fitted by least squares so that the expected
tokens of each domain, summed over documents as rate x tokens x posterior,
match the targets. Every round of the projected gradient is one aggregation
over all documents; only sums of the size of the domain list leave the
executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.lineage import saved
from retentio.llm.sampling import bounded_sample

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")  # words, and runs of signs


@dataclass
class DomainModel:
    """Evidence of each known token for each domain, log priors, and the factor that calibrates their sum."""

    evidence: dict[str, np.ndarray]
    priors: np.ndarray
    factor: float

    def posterior(self, text: str | None) -> np.ndarray:
        known = self.evidence.keys() & set(TOKEN.findall(text.lower())) if text else ()
        return softmax(self.priors + self.factor * sum((self.evidence[t] for t in sorted(known)), np.zeros(len(self.priors))))


def softmax(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max())
    return chances / chances.sum()


def train_domain_model(texts: list[str], domains: list[int], n_domains: int, least_documents: int = 5) -> DomainModel:
    """Naive Bayes on the tokens present in a text, calibrated on every fourth text.

    Only tokens in `least_documents` texts or more count, and only if their
    spread over the domains is no chance (chi-square of at least 20). A domain
    without texts gets the prior of half a text.
    """
    sizes = np.full(n_domains, 0.5)
    counts: dict[str, np.ndarray] = {}
    for i, (text, domain) in enumerate(zip(texts, domains, strict=True)):
        if i % 4:
            sizes[domain] += 1
            for token in set(TOKEN.findall(text.lower())):
                counts.setdefault(token, np.zeros(n_domains))[domain] += 1
    evidence = {}
    for token, seen in counts.items():
        if seen.sum() >= least_documents:
            expected = seen.sum() * sizes / sizes.sum()
            if ((seen - expected) ** 2 / expected).sum() >= 20:
                evidence[token] = np.log((seen + 0.5) / (sizes + 1)) - np.log((seen.sum() + 0.5) / (sizes.sum() + 1))
    model = DomainModel(evidence, np.log(sizes / sizes.sum()), 1.0)
    checks = list(zip(texts[::4], domains[::4], strict=True))
    losses = {}
    for factor in (1.0, 0.5, 0.25, 0.1, 0.05, 0.02):
        model.factor = factor
        losses[factor] = -sum(np.log(model.posterior(text)[domain] + 1e-9) for text, domain in checks)
    model.factor = min(losses, key=losses.get)
    return model


def fit_domain_model(documents: DataFrame, labelled: DataFrame, domains: list[str], sample: int = 2000, longest: int = 20_000) -> DomainModel:
    """Train on a bounded sample: about `sample` documents of each domain, none over `longest` characters.

    `labelled` has doc_id and domain; domains outside the list are ignored.
    """
    labelled = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    chosen = bounded_sample(labelled, "domain", "doc_id", sample)
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").limit(2 * sample * len(domains)).toPandas().sort_values(["doc_id", "domain"])
    model = train_domain_model(rows["text"].tolist(), [domains.index(x) for x in rows["domain"]], len(domains))
    shares = {row["domain"]: row["count"] for row in labelled.groupBy("domain").count().collect()}
    priors = np.array([shares.get(domain, 0) + 0.5 for domain in domains], dtype=float)
    model.priors = np.log(priors / priors.sum())  # the sample is balanced, the corpus isn't
    return model


def membership(model: DomainModel):
    """A column function from text to its token count and domain posterior."""

    @F.pandas_udf("tokens long, posterior array<double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "tokens": [len(text.split()) if text else 0 for text in texts],
            "posterior": [model.posterior(text) for text in texts],
        })

    return judge


def fit_rates(members: DataFrame, weights: list[float], rounds: int = 30, pull: float = 0.002, close: float = 1e-4) -> Callable[[Column], Column]:
    """The function from posterior to rate whose expected domain tokens match `weights` of all tokens.

    `members` has tokens and posterior. The rates minimise the squared misses
    of the targets plus a slight `pull` towards a rate of 1, so of all rates
    that match the targets the most even ones are found, and targets that no
    rates can match don't drive rates to extremes. Rates start at 1. A round
    sums up the domains' expected tokens, takes a gradient step scaled by the
    domains' overlap, and projects negative rates to 0. It ends when every
    domain is within `close` of all tokens of its optimum.
    """
    n = len(weights)
    moved = np.zeros(n)

    def rate(posterior: Column) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.lit(float(m)) * posterior[i] for i, m in enumerate(moved)), F.lit(0.0)))

    total = members.agg(F.sum("tokens")).first()[0] or 0
    targets = np.array(weights) / sum(weights) * total
    for _ in range(rounds if total else 0):
        rated = members.select("tokens", "posterior", rate(F.col("posterior")).alias("rate"))
        part = [F.col("tokens") * F.col("posterior")[i] for i in range(n)]
        sums = rated.agg(
            *(F.sum(F.col("rate") * part[i]) for i in range(n)),
            *(F.sum(F.when(F.col("rate") > 0, part[i] * F.col("posterior")[j]).otherwise(0.0)) for i in range(n) for j in range(n)),
        ).first()
        gradient = np.array(sums[:n]) - targets - pull * total * moved
        if np.abs(gradient).max() <= close * total:
            break
        moved = moved + np.linalg.solve(np.array(sums[n:]).reshape(n, n) + pull * total * np.eye(n), gradient)
    return rate


#: Share of the training tokens that each domain should have.
TARGETS = {"prose": 0.85, "junk": 0.1, "toxic": 0.05}


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain from labels (doc_id, quality, toxic): toxic before all else, then prose or junk by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "junk")
    return labels.select("doc_id", domain.alias("domain"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document of `folder` for the mix in TARGETS.

    One row for each row of documents: doc_id, tokens, rate, and the posterior
    of each domain. NULL and empty texts have no tokens and the posterior of
    the labels' shares.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_domain_model(documents, label_domains(spark.read.parquet(f"{folder}/labels.parquet")), list(TARGETS))
    members = saved(documents.select("doc_id", membership(model)("text").alias("found")).select("doc_id", "found.*"))
    rate = fit_rates(members, list(TARGETS.values()))
    shares = (F.col("posterior")[i].alias(f"p_{domain}") for i, domain in enumerate(TARGETS))
    return members.select("doc_id", "tokens", rate(F.col("posterior")).alias("rate"), *shares)


def with_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Documents, with all their columns, and mix_rate, how often training should see each."""
    model = fit_domain_model(documents, label_domains(labels), list(targets))
    found = membership(model)("text")
    rate = fit_rates(saved(documents.select(found.alias("found")).select("found.*")), list(targets.values()))
    return documents.withColumn("mix_rate", rate(found["posterior"]))
