"""Personal data: fixed patterns, widened by boosted trees over loosely generated candidates.

The fixed patterns find well-formed e-mail and IP addresses, card and phone
numbers. A second, loose pattern proposes everything with a digit or an `@`.
Candidates that the fixed patterns confirm are known personal data, the rest
is unjudged. Boosted trees learn from form and context which unjudged
candidates look the same, and those above a calibrated score are added. People
also write numbers and addresses in ways that the patterns miss, so the known
ones are shown to the trees in such a way too.

Everything runs as Spark expressions: the trees are turned into nested
conditions, so scoring needs neither a shuffle nor Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Order of kinds among spans with the same start; `likely` is what the trees add.
KINDS = ("email", "ip", "card", "phone", "likely")
#: A match may only begin where its first run of characters begins or the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "likely": r"(?:\G|(?<![^\s,;]))[^\s,;0-9@]*+[0-9@][^\s,;]*+(?:[\x20-]\(?[0-9][^\s,;]*+)*+",
}
#: Characters without which a pattern can't match, where a single one is needed.
NEEDED = {"email": "@", "phone": "+"}
#: What the trees see of a candidate: how often each pattern occurs in it.
FORM = {
    "letters": "[A-Za-z]", "digits": "[0-9]", "groups": "[0-9]+", "ats": "@", "dots": "[.]", "pluses": "[+]",
    "hyphens": "-", "blanks": "[ ]", "brackets": "[()]", "signs": "[^A-Za-z0-9@.+() -]",
}
CONTEXT = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|ip|address)\W*$"
#: Ways to write known personal data that no fixed pattern matches: pattern and replacement.
OTHER_FORMS = {r"^[+]": "", "@": "(at)", r"^[+][0-9]{1,3}[ -]?": "0"}
#: Elements of an array that are added up in one go. Longer arrays are cut, since each sum is appended to a copy of the ones before it.
BLOCK = 256
#: Beyond the end of any text.
FAR = 2**31 - 1


def valid(kind: str, value: Column) -> Column:
    """Whether a match passes its kind's further checks."""
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, "[.]"), lambda part: F.coalesce(F.try_to_number(F.right(part, F.lit(3)), F.lit("999")), F.lit(0)) <= 255
        )
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def running(name: str, combine: Callable[[Column, Column], Column]) -> Callable[[DataFrame], DataFrame]:
    """Replaces the array column `name` by its running totals under `combine`, which starts from 0."""

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda seen, x: F.concat(seen, F.array(combine(F.element_at(seen, -1), x))))

    def run(rows: DataFrame) -> DataFrame:
        starts = F.when(F.size(name) > 0, F.sequence(F.lit(1), F.size(name), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        cut = rows.withColumn("_blocks", F.transform(starts, lambda at: F.slice(name, at, BLOCK)))
        of_block = F.transform("_blocks", lambda block: F.aggregate(block, F.lit(0), combine))
        before = cut.withColumn("_before", F.slice(totals(of_block, F.lit(0)), 1, F.size("_blocks")))
        joined = F.flatten(F.zip_with("_blocks", "_before", lambda block, start: F.slice(totals(block, start), 2, BLOCK)))
        return before.withColumn(name, joined).drop("_blocks", "_before")

    return run


def located(kind: str) -> Column:
    """Spans of a kind from its columns: `_found`, the matches, `_gaps`, the texts between them, and `_ends`, where they end."""
    spans = F.transform(
        f"{kind}_ends",
        lambda end, i: F.struct(
            (end - F.length(F.get(f"{kind}_found", i))).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            F.get(f"{kind}_found", i).alias("value"), F.right(F.get(f"{kind}_gaps", i), F.lit(16)).alias("before"),
        ),
    )
    return F.filter(spans, lambda x: valid(kind, x["value"]))


def with_spans(documents: DataFrame) -> DataFrame:
    """Adds `base`, the spans of the fixed patterns, and `loose`, the candidates, `known` if they touch one of those."""
    text, matches = F.coalesce(F.col("text"), F.lit("")), []
    for kind, pattern in PATTERNS.items():
        present = text.contains(NEEDED[kind]) if kind in NEEDED else text.rlike("[0-9@]")
        found = F.when(present, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
        gaps = F.when(present, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
        matches += [found.alias(f"{kind}_found"), gaps.alias(f"{kind}_gaps")]
    rows = documents.select("doc_id", "text", *matches)
    for kind in KINDS:
        lengths = F.transform(f"{kind}_found", lambda value, i: F.length(F.get(f"{kind}_gaps", i)) + F.length(value))
        rows = running(f"{kind}_ends", lambda a, b: a + b)(rows.withColumn(f"{kind}_ends", lengths))
    rows = rows.select("doc_id", "text", F.concat(*map(located, KINDS[:4])).alias("base"), located("likely").alias("loose"))

    # In the order of starts, a candidate touches a known span if an earlier one ends, or a later one starts, inside it.
    likely = KINDS.index("likely")
    merged = rows.withColumn("merged", F.array_sort(F.concat("base", "loose")))
    ends = F.transform("merged", lambda x: F.when(x["kind"] == likely, 0).otherwise(x["end"]))
    from_far = F.transform("merged", lambda x: F.when(x["kind"] == likely, 0).otherwise(FAR - x["start"]))
    larger = lambda a, b: F.greatest(a, b)
    merged = running("reach", larger)(merged.withColumn("reach", ends))
    merged = running("ahead", larger)(merged.withColumn("ahead", F.reverse(from_far)))
    touching = lambda x, i: (F.get("reach", i) > x["start"]) | (FAR - F.get("ahead", F.size("ahead") - 1 - i) < x["end"])
    judged = F.transform("merged", lambda x, i: x.withField("known", touching(x, i)))
    return merged.select("doc_id", "text", "base", F.filter(judged, lambda x: x["kind"] == likely).alias("loose"))


def features(span: Column) -> dict[str, Column]:
    counts = {name: F.regexp_count(span["value"], F.lit(pattern)).cast("double") for name, pattern in FORM.items()}
    return counts | {"length": F.length(span["value"]).cast("double"), "context": span["before"].rlike(CONTEXT).cast("double")}


def tree_condition(description: str, names: list[str]) -> str:
    """A tree's printed rules as one SQL expression over a lambda variable `x`."""
    parts = []
    for line in description.splitlines()[1:]:
        line = line.strip()
        if rule := re.match(r"If \(feature (\d+) <= (\S+)\)", line):
            parts.append(f"(case when x.{names[int(rule[1])]} <= {rule[2]}D then ")
        elif line.startswith("Else"):
            parts.append(" else ")
        elif rule := re.match(r"Predict: (\S+)", line):
            parts.append(f"{rule[1]}D")
    # Each `else` branch ends its condition: close every condition as soon as both branches are complete.
    text, open_branches = "", []
    for part in parts:
        text += part
        if part.startswith("(case"):
            open_branches.append(0)
        elif part != " else ":
            while open_branches:
                open_branches[-1] += 1
                if open_branches[-1] < 2:
                    break
                open_branches.pop()
                text += " end)"
    return text


def fit_trees(spans: DataFrame, recall: float = 0.75) -> tuple[str, float]:
    """SQL of the trees' score over `x`, and the score that `recall` of the known personal data reaches.

    Trained on three quarters of all distinct candidates; the rest sets the
    threshold. Candidates that look alike to the trees become one row with
    their number as its weight, so training stays small on large tables.
    Without both known and unjudged candidates there is nothing to learn and
    nothing is added.
    """
    names = [*FORM, "length", "context"]
    seen = spans.select(F.explode_outer("loose").alias("x")).select(F.col("x.known").cast("double").alias("label"), "x.value", "x.before")
    distinct = seen.groupBy("value").agg(F.max("label").alias("label"), F.max("before").alias("before")).where("value is not null")
    forms = F.array("value", *(F.when(F.col("label") == 1, F.regexp_replace("value", old, new)) for old, new in OTHER_FORMS.items()))
    written_so = distinct.select("label", "before", F.explode(F.array_distinct(F.array_compact(forms))).alias("value"))
    described = written_so.select(
        "label", (F.pmod(F.xxhash64("value", F.lit("fold")), F.lit(4)) == 0).alias("checks"),
        *(column.alias(name) for name, column in features(F.struct("value", "before")).items()),
    )
    rows = described.groupBy("label", "checks", *names).agg(F.count("*").alias("weight")).cache()
    try:
        if rows.where("not checks").select("label").distinct().count() < 2:
            return "0D", 1.0
        assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("not checks"))
        model = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="weight").fit(assembled)
        terms = [f"{weight}D * {tree_condition(tree.toDebugString, names)}" for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
        score = " + ".join(terms)
        known = rows.where("checks and label = 1").select("weight", F.struct(*names).alias("x")).select("weight", F.expr(score).alias("score"))
        least = known.agg(F.percentile("score", F.lit(1 - recall), F.col("weight"))).first()[0]
        return score, max(0.0, least if least is not None else 0.0)
    finally:
        rows.unpersist()


def personal_spans(documents: DataFrame) -> DataFrame:
    """Adds `base` and `spans` to doc_id and text: the fixed patterns' spans, and those with the trees' added.

    Both are sorted by start, then kind. A NULL text counts as empty.
    """
    found = with_spans(documents)
    score, least = fit_trees(found)
    unknown = F.filter("loose", lambda x: ~x["known"])
    described = F.transform(unknown, lambda x: F.struct(x.alias("span"), *(c.alias(n) for n, c in features(x).items())))
    likely = F.expr(f"transform(filter(described, x -> {score} >= {least}D), x -> x.span)")
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return (
        found.withColumn("described", described)
        .select(
            "doc_id", "text", F.array_sort(plain(F.col("base"))).alias("base"),
            F.array_sort(F.concat(plain(F.col("base")), plain(likely))).alias("spans"),
        )
    )


def written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of `folder`.

    One row for each row of documents: doc_id, the number of matches of each
    fixed pattern, base_sha256 over their spans, and all spans as
    kind:start:end in code points.
    """
    spans = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS[:4]), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
