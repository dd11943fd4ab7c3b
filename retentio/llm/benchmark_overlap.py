"""Benchmark decontamination: item-sized windows compared by SimHash, then by weighted shingles.

A document leaks a benchmark item if a window of the item's length says
nearly the same. Windows are laid only where a document shares a five-word
shingle with an item, since without one the similarity is zero. Windows and
items get 64-bit SimHashes of their words. The lowest similarity gives the
radius within which the hashes of a pair lie but for about one in a thousand:
23 bits for 0.8. Two hashes that close differ by two bits or fewer in at least
one of their eight bytes. Items are indexed by all such bytes, so the index
finds every item within the radius. Pairs found are verified exactly.

All steps are Spark expressions. Arrays are taken apart with the outer forms of
explode: the plain ones filter out empty arrays first, and that filter would
compute the arrays anew inside its own loops.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
#: Shingle rows of the benchmark up to which they are sent to all executors (about 24 bytes each).
MOST_BROADCAST = 1_000_000

#: Characters of scripts that are written without blanks: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"

#: 64-bit SimHash of the array `hashes`: a bit is set if it is set in most of them.
SIMHASH = """
aggregate(
  transform(sequence(0, 63), b ->
    if(2 * aggregate(hashes, 0, (n, h) -> n + getbit(h, b)) > size(hashes), shiftleft(1L, b), 0L)),
  0L, (x, y) -> x | y)
"""
#: The bytes of a SimHash, numbered.
PROBES = "transform(sequence(0, 7), k -> int(k * 256 + (shiftrightunsigned(simhash, 8 * k) & 255)))"


def hash_radius(least: float) -> int:
    """Bits by which the SimHashes of texts with a share `least` of their words in common differ at most.

    Each bit differs with the probability angle / pi; three standard deviations are added to the mean.
    """
    differs = math.acos(least) / math.pi
    return min(64, math.ceil(64 * differs + 3 * math.sqrt(64 * differs * (1 - differs))))


def index_entries(radius: int) -> str:
    """SQL of the numbered bytes that a hash within `radius` bits of `simhash` has at least one of."""
    flips = ", ".join(str(bits) for bits in range(256) if bits.bit_count() <= radius // 8)
    return f"flatten(transform({PROBES}, p -> transform(array({flips}), bits -> p ^ bits)))"


def shingles_of(hashes: str):
    """Hashes of the five-word shingles of an array of word hashes, in order."""
    return F.when(
        F.size(hashes) >= SHINGLE,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE)))),
    ).otherwise(F.array().cast("array<bigint>"))


def hashed_words(rows: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` and `hashes`, the hashes of the text's words in lower case and without punctuation.

    In scripts that are written without blanks each character is a word.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED + r"\p{M}*", " $0 ")).otherwise(text)
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))
    return rows.select(*kept, F.transform(F.split(text, " "), lambda word: F.xxhash64(word)).alias("hashes"))


def leaked_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, item_id, first_word and similarity of every benchmark item that a document repeats.

    `documents` has doc_id and text, `benchmark` item_id and text. The
    similarity is the weighted share of the item's five-word shingles that the
    best window holds; shingles that many items share weigh less. Items with
    fewer than five words can't be told from chance and match nothing, as do
    NULL and empty texts and rows without a doc_id. Repeated rows give one result.
    """
    radius = hash_radius(least)
    # An item whose texts differ counts as several items until the end.
    versions = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"), "text").dropDuplicates(["item"])
    items = hashed_words(versions, "item").where(F.size("hashes") >= SHINGLE)
    items = items.withColumn("length", F.size("hashes")).withColumn("simhash", F.expr(SIMHASH)).withColumn("shingles", shingles_of("hashes"))
    places = items.select("item", "length", F.posexplode_outer("shingles").alias("at", "shingle"))
    common = places.groupBy("shingle").agg(F.count_distinct("item").alias("items"))
    weighed = (
        places.join(common, "shingle").groupBy("item", "at").agg(F.first("shingle").alias("shingle"), F.first("items").alias("items"))
        .groupBy("item").agg(F.collect_list(F.struct("shingle", (1 / F.col("items")).alias("weight"))).alias("weighted"))
    )
    index = items.join(weighed, "item").select("item", "length", "simhash", "weighted", F.explode_outer(F.expr(index_entries(radius))).alias("probe"))

    anchors = places.select("shingle", "at", "length").distinct()
    if anchors.count() <= MOST_BROADCAST:
        anchors = F.broadcast(anchors)
    texts = hashed_words(documents, "doc_id").select("doc_id", shingles_of("hashes").alias("shingles"))
    places = (
        texts.select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
        .join(anchors, "shingle")
        .select("doc_id", F.struct("length", F.greatest(F.lit(0), F.col("place") - F.col("at")).alias("first_word")).alias("window"))
        .groupBy("doc_id").agg(F.collect_set("window").alias("places"))
    )
    # Only texts with a shared shingle are read again; their windows are cut out before rows multiply.
    concerned = hashed_words(documents.select("doc_id", "text").join(places, "doc_id"), "doc_id", "places")
    cut = F.transform(
        "places", lambda x: F.struct(x["length"].alias("length"), x["first_word"].alias("first_word"), F.slice("hashes", x["first_word"] + 1, x["length"]).alias("hashes"))
    )
    windows = (
        concerned.select("doc_id", F.explode_outer(cut).alias("window")).select("doc_id", "window.*")
        .withColumn("simhash", F.expr(SIMHASH))
        .withColumn("shingles", shingles_of("hashes"))
    )
    probes = windows.select("doc_id", "length", "first_word", "shingles", F.col("simhash").alias("window_hash"), F.explode_outer(F.expr(PROBES)).alias("probe"))
    held = F.aggregate(
        "weighted", F.lit(0.0), lambda total, x: total + F.when(F.array_contains("shingles", x["shingle"]), x["weight"]).otherwise(0.0)
    )
    full = F.aggregate("weighted", F.lit(0.0), lambda total, x: total + x["weight"])
    return (
        probes.join(index, ["length", "probe"])
        .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("window_hash"))) <= radius)
        .select("doc_id", "item.item_id", "first_word", (held / full).alias("similarity"))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word"), F.max("similarity").alias("similarity"))
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items repeated in the documents of `folder`."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents, with all their columns, that repeat no benchmark item."""
    leaking = leaked_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)
