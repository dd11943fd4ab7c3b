"""Language identification with language-bitmask n-gram filters.

One Bloom filter is kept for each language, all with the same hash positions
and stored bit-sliced: the entry at a position holds one bit for each
language. A single lookup of an n-gram therefore returns every language that
contains it. A text goes to the language with the most n-grams found, after
subtracting the hits expected by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.sampling import bounded_sample, in_fold

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
SIZES = (3, 5)
#: Odd multipliers, one for each character of an n-gram and one for each hash position.
CHARACTER_FACTORS = np.random.default_rng(11).integers(1 << 62, size=max(SIZES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POSITION_FACTORS = np.random.default_rng(12).integers(1 << 62, size=3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(text: str | None) -> np.ndarray | None:
    """Hashes of all letter n-grams of a text, word ends counted as blanks; None without a letter."""
    words = LETTERS.findall(text.lower()) if text else []
    if not words:
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    parts = []
    for n in SIZES:
        if len(codes) >= n:
            grams = np.full(len(codes) - n + 1, n, dtype=np.uint64)
            for i in range(n):
                grams += codes[i : len(codes) - n + 1 + i] * CHARACTER_FACTORS[i]
            parts.append(grams ^ (grams >> np.uint64(29)))
    return np.concatenate(parts)


@dataclass
class LanguageFilters:
    """languages: their names; most_common first among equals. bits: a row for each position, 8 languages a byte."""

    languages: list[str]
    bits: np.ndarray
    chance: np.ndarray

    def positions(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - int(len(self.bits)).bit_length() + 1)
        return [(grams * factor) >> shift for factor in POSITION_FACTORS]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and its share of the n-grams credited to any language."""
        grams = ngrams(text)
        if grams is None or not self.languages:
            return "und", 0.0
        first, *others = self.positions(grams)
        found = self.bits[first]
        for at in others:
            found = found & self.bits[at]
        counts = np.array([
            int(np.count_nonzero(found[:, i // 8] & np.uint8(1 << i % 8))) for i in range(len(self.languages))
        ])
        expected = self.chance * len(grams)
        credit = np.maximum(0.0, (counts - expected) / (1.0 - self.chance))
        best = int(credit.argmax())
        return self.languages[best], float(credit[best] / credit.sum()) if credit.sum() else 0.0


def build_filters(texts: list[str], languages: list[str], positions_log2: int = 22) -> LanguageFilters:
    """Filters from labelled texts.

    An n-gram belongs to a language if at least two of its texts hold it (one
    where the language has under ten texts) and it is at least a quarter as
    frequent there as in the language where it is most frequent, so foreign
    passages inside a text do not spread to the filter.
    """
    seen: dict[str, list[np.ndarray]] = {}
    for text, language in zip(texts, languages, strict=True):
        grams = ngrams(text)
        if grams is not None:
            seen.setdefault(language, []).append(np.unique(grams))
    names = sorted(seen, key=lambda x: (-len(seen[x]), x))
    shares = []
    for name in names:
        grams, counts = np.unique(np.concatenate(seen[name]), return_counts=True)
        often = counts >= (2 if len(seen[name]) >= 10 else 1)
        shares.append((grams[often], counts[often] / len(seen[name])))
    filters = LanguageFilters(names, np.zeros((1 << positions_log2, max(1, -(-len(names) // 8))), dtype=np.uint8), np.zeros(len(names)))
    if not names:
        return filters
    known, place = np.unique(np.concatenate([g for g, _ in shares]), return_inverse=True)
    top = np.zeros(len(known))
    np.maximum.at(top, place, np.concatenate([s for _, s in shares]))
    for i, (grams, share) in enumerate(shares):
        own = grams[share >= 0.25 * top[np.searchsorted(known, grams)]]
        for at in filters.positions(own):
            filters.bits[at, i // 8] |= np.uint8(1 << i % 8)
        filters.chance[i] = np.count_nonzero(filters.bits[:, i // 8] & np.uint8(1 << i % 8)) / len(filters.bits)
    filters.chance **= len(POSITION_FACTORS)
    return filters


def fit_languages(documents: DataFrame, sample: int = 600, longest: int = 20_000) -> LanguageFilters:
    """Learn from a bounded sample: about `sample` documents of each language, none over `longest` characters.

    `documents` has doc_id, text and lang; rows without text or lang are not used.
    """
    labelled = documents.select("doc_id", "text", "lang").where(F.length("text") <= longest)
    rows = bounded_sample(labelled, "lang", "doc_id", sample).select("text", "lang").toPandas()
    return build_filters(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of `folder`, learned from two thirds of the documents with a known one.

    One row for each row of documents: doc_id, held_out (not used for
    training), lang_pred, and score, the winner's share of the evidence.
    lang_pred is `und` if the text is NULL or has no letter, or if no language
    could be learned. A text whose n-grams are all unknown goes to the most
    frequent language with score 0.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    filters = fit_languages(documents.where(~held_out))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(text) for text in texts], columns=["lang_pred", "score"])

    predicted = documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")
