"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles. Equal sets are one class, so
   exact copies are compared once, however many there are.
2. MinHash signatures of the classes are cut into bands. Classes that share a
   band are candidates.
3. A candidate pair's signatures are compared batch by batch. The pair is
   given up as soon as the posterior chance that it reaches the wanted
   similarity falls below a chosen miss probability.
4. Survivors are verified exactly on their full shingle sets, and verified
   links are joined into groups.

A band can hold very many classes, such as variants of one template. Their
pairs are never listed: members are first compared with one hub of the band.
Those that still lie in different groups afterwards are compared in blocks,
from which only the links come back.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.llm.lineage import saved
from retentio.llm.shingles import minhash, shingle_set

#: At a similarity of 0.8, 40 bands of 6 rows miss about 5 pairs in a million.
BANDS, ROWS = 40, 6
FACTORS = np.random.default_rng(5).integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = np.random.default_rng(6).integers(1 << 32, size=BANDS * ROWS, dtype=np.uint32)
MIX = np.random.default_rng(7).integers(1 << 62, size=ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BATCH = 48
#: Shingles of the texts that are compared as one block.
BLOCK = 1 << 17

FINGERPRINT_TYPE = "n_shingles long, set_sum long, set_mix long, bands array<long>, signature binary"


def fingerprint(text: str | None, words: int) -> tuple:
    """Size and identity of a text's shingle set, its band keys, and one byte of every MinHash value."""
    prints = shingle_set(text, words)
    if not len(prints):
        return 0, 0, 0, [], b""
    least = minhash(prints, FACTORS, OFFSETS)
    bands = (least.reshape(BANDS, ROWS).astype(np.uint64) * MIX).sum(axis=1) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
    mixed = (prints ^ (prints >> np.uint64(31))) * MIX[0]
    return (
        len(prints), int(prints.sum().view(np.int64)), int((mixed ^ (mixed >> np.uint64(29))).sum().view(np.int64)),
        bands.view(np.int64), (least >> np.uint32(24)).astype(np.uint8).tobytes(),
    )


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal values among `compared` with which a pair may still reach `similarity`.

    With a uniform prior, the posterior chance of reaching it after k matches
    is a binomial tail; below `miss` the pair is given up.
    """
    chance = 0.0
    for k in range(compared + 1):
        chance += comb(compared + 1, k) * similarity**k * (1 - similarity) ** (compared + 1 - k)
        if chance >= miss:
            return k
    return compared


def may_be_similar(first: list[bytes], second: list[bytes], similarity: float, miss: float) -> np.ndarray:
    """Which pairs of signatures survive all batches."""
    a, b = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(x), BANDS * ROWS) for x in (first, second))
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=int)
    for end in range(BATCH, BANDS * ROWS + 1, BATCH):
        matches[alive] += (a[alive, end - BATCH : end] == b[alive, end - BATCH : end]).sum(axis=1)
        alive = alive[matches[alive] >= least_matches(end, similarity, miss)]
    passed = np.zeros(len(a), dtype=bool)
    passed[alive] = True
    return passed


def verified_links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) of class ids whose shingle sets have at least `percent` % of their union in common."""

    @F.pandas_udf("boolean")
    def plausible(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(may_be_similar(first.tolist(), second.tolist(), percent / 100, miss))

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}
        found = []
        for a, b in zip(first, second, strict=True):
            if a not in known:
                known = {a: shingle_set(a, words)}
            x, y = known[a], shingle_set(b, words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(found, dtype=bool)

    signatures = classes.select("id", "signature")
    likely = saved(
        pairs.join(signatures.withColumnsRenamed({"id": "a", "signature": "first"}), "a")
        .join(signatures.withColumnsRenamed({"id": "b", "signature": "second"}), "b")
        .where(plausible("first", "second"))
        .select("a", "b")
    )
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(needed, "id")
    return (
        likely.join(texts.withColumnsRenamed({"id": "a", "text": "first"}), "a")
        .join(texts.withColumnsRenamed({"id": "b", "text": "second"}), "b")
        .where(similar("first", "second"))
        .select("a", "b")
    )


def block_links(rows: pd.DataFrame, words: int, percent: int, miss: float) -> pd.DataFrame:
    """Links (a, b) that join the components of `rows` (id, component, block, signature, text) as far as their texts are similar.

    Rows of two blocks are compared across the blocks only, rows of one block
    with each other. Components that a link has joined are not compared again.
    """
    counts = rows["block"].value_counts()
    rows = rows.sort_values("block", key=lambda block: block != counts.idxmin(), kind="stable")
    two = len(counts) > 1
    sets = [shingle_set(text, words) for text in rows["text"]]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(codes), dtype=np.int64)
    names, blocks = pd.factorize(rows["component"])[0], rows["block"].to_numpy()
    signatures, ids = rows["signature"].tolist(), rows["id"].tolist()
    found = []
    for i in range(counts.min() if two else len(rows) - 1):  # of two blocks, each row of the smaller one is held against the larger one
        later = slice(i + 1, None)
        open_ = (names[later] != names[i]) & (100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i]))
        others = np.flatnonzero(open_ & (blocks[later] != blocks[i]) if two else open_) + i + 1
        if len(others):
            others = others[may_be_similar([signatures[i]] * len(others), [signatures[j] for j in others], percent / 100, miss)]
        if not len(others):
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[ends[i] :]], ends[i:-1] - ends[i])[others - i - 1]
        marked[own] = 0
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if names[j] != names[i]:
                names[names == names[j]] = names[i]
                found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["a", "b"])


def links_in_blocks(rows: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between different components that share a band, for `rows` (band, lead, id, n_shingles, component).

    lead is the smallest id of the band. Classes go with their lead's own lead,
    which brings the variants of a template together. Those under one lead are
    dealt into blocks of about BLOCK shingles, and blocks that meet in a band
    are compared as a whole. So no row is made for each pair, and a comparison
    holds two blocks in memory.
    """
    led = saved(rows.groupBy("id", "component").agg(F.min("lead").alias("lead"), F.max("n_shingles").alias("n_shingles")))
    further = led.groupBy(F.col("id").alias("lead")).agg(F.min("lead").alias("further"))
    placed = saved(led.join(further, "lead").drop("lead").withColumnRenamed("further", "lead"))
    parts = placed.groupBy("lead").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = saved(placed.join(parts, "lead").select("id", "component", F.xxhash64("lead", part).alias("block")))
    met = rows.join(blocks.select("id", "block"), "id").groupBy("band", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    first, second = (met.select("band", *(F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high"))) for side in ("a", "b"))
    block_pairs = (
        first.join(second, "band")
        .where("a_block <= b_block and least(a_low, b_low) <> greatest(a_high, b_high)")
        .select("a_block", "b_block").distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("a_block", "b_block"))))
    )
    members = blocks.join(classes.select("id", "signature"), "id").join(texts, "id")
    kind = dict(blocks.dtypes)["id"]
    return (
        block_pairs.join(members, "block").groupBy("a_block", "b_block")
        .applyInPandas(lambda group: block_links(group, words, percent, miss), f"a {kind}, b {kind}")
    )


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-7) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `documents` (doc_id, text).

    Two documents are linked if their sets of `words`-word shingles share at
    least `percent` % of their union. component_id is the smallest doc_id
    reachable over links; the document with that id is kept. Texts without
    words are linked with nothing. Rows without a doc_id are linked with
    nothing either, have no component_id and are kept. Repeated doc_ids are
    one group, and all rows with the smallest id are kept.
    """

    @F.pandas_udf(FINGERPRINT_TYPE)
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        names = ["n_shingles", "set_sum", "set_mix", "bands", "signature"]
        return pd.DataFrame([fingerprint(text, words) for text in texts], columns=names)

    documents = documents.select("doc_id", "text")
    prints = saved(documents.select("doc_id", fingerprints("text").alias("print")).select("doc_id", "print.*"))
    same_set = ["n_shingles", "set_sum", "set_mix"]
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    # Bands and signature follow from the set, so any copy's will do; only the ids are needed to choose one.
    owners = saved(filled.groupBy(*same_set).agg(F.min("doc_id").alias("id")))
    classes = saved(
        filled.join(owners.select(F.col("id").alias("doc_id"), *same_set), ["doc_id", *same_set], "left_semi")
        .select(F.col("doc_id").alias("id"), "n_shingles", "bands", "signature")
        .dropDuplicates(["id", "n_shingles"])
    )
    texts = documents.withColumnRenamed("doc_id", "id")

    members = classes.select(F.explode("bands").alias("band"), "id", "n_shingles")
    hubs = members.groupBy("band").agg(F.min(F.struct("id", "n_shingles")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    crowded = saved(members.join(hubs, "band").drop("size"))
    near_size = F.least("n_shingles", "hub.n_shingles") * 100 >= percent * F.greatest("n_shingles", "hub.n_shingles")
    pairs = (
        crowded.where(F.col("id") != F.col("hub.id")).where(near_size)
        .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
    )
    links = saved(verified_links(pairs, classes, texts, words, percent, miss))
    grouped = connected_components(links)

    rest = (
        crowded.select("band", "id", "n_shingles")
        .join(grouped.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    open_bands = (
        rest.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("lead"))
        .where("low <> high").select("band", "lead")
    )
    more = saved(links_in_blocks(saved(rest.join(open_bands, "band")), classes, texts, words, percent, miss))
    if not more.isEmpty():
        grouped = connected_components(links.unionByName(more))

    found = owners.join(grouped.withColumnRenamed("node", "id"), "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        prints.select("doc_id", *same_set)
        .join(found, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of `folder`, on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    dropped = near_duplicate_groups(documents).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
