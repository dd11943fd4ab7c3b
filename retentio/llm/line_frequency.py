"""Quality rules: lines that recur across a source's documents, and repetition inside a document.

A line found in many documents of one source is boilerplate. Such lines are
taken out, and a document that mostly consists of them is rejected. Documents
that fail the fixed rules on length and repetition are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.lineage import saved

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
LEAST_WORDS = 10
#: Entries (rows, and places in their lists) up to which a side of a join is sent to all executors, at most about 100 bytes each.
MOST_BROADCAST = 1_000_000


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda word: word != "")


def text_measures(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of `documents`, which has the columns doc_id, source and text, and all_lines, the split text.

    n_repeat_words counts the words covered by five-word windows that occur
    more than once in the text. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    window = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    numbered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h: bigint, i: int>>"))
    repeated = F.array_sort(
        F.transform(
            F.filter(
                "numbered",
                lambda x, j: F.coalesce(x["h"] == F.get("numbered", j + 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get("numbered", j - 1)["h"], F.lit(False)),
            ),
            lambda x: x["i"],
        )
    )
    covered = F.transform("starts", lambda start, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - start, F.lit(WINDOW))))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.select(
            "doc_id", "source", F.xxhash64(text).alias("text_hash"), words_of(text).alias("words"), lines.alias("lines"),
            F.length(text).alias("n_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.split("text", "\n").alias("all_lines"),
        )
        .withColumn("windows", window)
        .withColumn("numbered", numbered)
        .withColumn("starts", repeated)
        .select(
            "doc_id", "source", "text_hash", "n_chars", "all_lines",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_repeat_words"),
        )
    )


def frequent_lines(documents: DataFrame, most_documents: int) -> DataFrame:
    """Places of lines above the limit, counted from 0, for each source, doc_id and text_hash that has any.

    Lines are compared with letters in one case and blanks collapsed. In lines
    that are mostly letters all numbers are alike; lines of figures differ if
    their numbers do. Blank lines don't count. A line is above the limit if it occurs
    in more than `most_documents` different texts of its source, however large
    the source is. Copies of one text count once, so a copied document does
    not turn its own lines into boilerplate.
    """
    def line_hash(line: Column) -> Column:
        wordy = 3 * F.length(F.regexp_replace(line, r"[^0-9]+", "")) < F.length(F.regexp_replace(line, r"[^\p{L}0-9]+", ""))
        alike = F.when(line.rlike("[0-9]"), F.when(wordy, F.regexp_replace(line, "[0-9]+", "0")).otherwise(line)).otherwise(line)
        return F.xxhash64(F.trim(F.lower(F.regexp_replace(alike, BLANKS, " "))))

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (
        documents.select(
            F.coalesce(F.col("source"), F.lit("")).alias("source"), "doc_id", F.xxhash64(text).alias("text_hash"),
            F.posexplode_outer(F.transform(F.split(text, "\n"), line_hash)).alias("place", "line"),
        )
        .where(F.col("line") != F.xxhash64(F.lit("")))
    )
    frequent = (
        rows.select("source", "line", "text_hash").distinct()
        .groupBy("source", "line").count()
        .where(F.col("count") > most_documents)
        .select("source", "line")
    )
    return (
        rows.join(small_broadcast(frequent), ["source", "line"], "left_semi")
        .groupBy("source", "doc_id", "text_hash")
        .agg(F.collect_set("place").alias("places"))  # repeated rows count once
    )


def small_broadcast(rows: DataFrame, entries: Column | None = None) -> DataFrame:
    """`rows`, computed once, and sent to all executors if their `entries` (one for each row if not given) add up to little."""
    rows = saved(rows)
    total = rows.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return F.broadcast(rows) if total <= MOST_BROADCAST else rows


def judge_quality(documents: DataFrame, most_documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """Measures, verdict and text without frequent lines for every row of `documents` (doc_id, source, text).

    The measures and base_failed describe the text as it came. A document is
    kept if it passes the fixed rules (ten words or more, at most a fifth of
    them in repeated five-word windows) and the text without frequent lines
    still has ten words and `least_left` of the characters. NULL texts count
    as empty and stay NULL, NULL sources count as one source. Repeated rows
    get the same verdict.
    """
    frequent = small_broadcast(frequent_lines(documents, most_documents), 1 + F.size("places")).select(
        F.col("source").alias("in_source"), F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash"), "places"
    )
    same = (
        (F.coalesce(F.col("source"), F.lit("")) == F.col("in_source"))
        & F.col("doc_id").eqNullSafe(F.col("in_id"))
        & (F.col("text_hash") == F.col("in_hash"))
    )
    # The lines are split before the join: split after it, they would be split anew for each line taken from them.
    others = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), "places")
    left = F.when(F.col("places").isNull(), F.col("all_lines")).otherwise(F.transform(others, lambda place: F.get("all_lines", place)))
    chars = F.aggregate("places", F.lit(0), lambda total, place: total + F.length(F.get("all_lines", place)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    words_left = F.when(F.col("frequent_chars") > 0, F.size(words_of(F.col("text")))).otherwise(F.col("n_words"))
    enough = (words_left >= LEAST_WORDS) & (F.length("text") >= least_left * F.col("n_chars"))
    measures = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        text_measures(documents).join(frequent, same, "left")
        .select(*measures, "n_chars", F.coalesce(chars, F.lit(0)).alias("frequent_chars"), F.array_join(left, "\n").alias("text"))
        .select(*measures, failed.alias("base_failed"), (~failed & F.coalesce(enough, F.lit(False))).alias("kept"), "frequent_chars", "text")
    )


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, verdict and text without frequent lines for every document of `folder`."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
