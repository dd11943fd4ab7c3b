"""Least-cost repair of conversations whose turns are missing, damaged or out of order.

A sound conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given
another role, deleted or inserted, each at a price. Of all cheapest repairs
the one with the alphabetically least audit counts, an audit being the
letters of its edits in order: D(elete), I(nsert), K(eep), R(erole).

Conversations are cut into blocks of turns, so that one with a large share of
all turns is spread over many tasks. For each block and each pair of states
before and after it, dynamic programming marks the edits that cheapest
repairs can use. These form a graph; its nodes are ranked by the first 1, 2,
4, 8 ... letters of their least audit, and the pointers to the node after as
many letters double along. Costs and ranks of the blocks are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.lineage import saved
from retentio.operators.sequence import sequence_number

TURNS_OF_BLOCK = 1024
#: Nodes of the graph that are ranked together; bounds the memory of a task.
MOST_NODES = 4_000_000

#: States name the role that spoke last. The same numbers code the roles; 0 is then any role that can't be kept.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must follow each state. A system turn may also follow START.
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
#: What is left to do after the last turn, by state: the edits and their cost.
ENDING, ENDING_COST = ["", "II", "I", ""], np.array([0, 6, 3, 0])
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
IMPOSSIBLE = 1 << 40
LETTERS = np.frombuffer(b".DIKR", dtype=np.uint8)

SOUND, CUT_SHORT, UNWANTED = range(3)

PATHS = "cost array<bigint>, rank array<bigint>, audit array<string>"
CHAIN = "cost bigint, picks array<int>, ending string"
EDITS = "array<struct<source: int, edit: string, role: string>>"


def edit_costs(symbols: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit (D, I, K, R) at some turns, and of the cheapest, by state before and at the block's end.

    `symbols` holds role + 4 x condition of each turn, `after` the costs from the next turn on.
    """
    role, condition = symbols % 4, symbols // 4
    extra = (np.array([0, TRUNCATED, IMPOSSIBLE])[condition])[:, None, None]
    fits = (role[:, None] == FOLLOWING) | ((role == SYSTEM)[:, None] & (np.arange(4) == START))
    delete = after + DELETE
    keep = np.where(fits[:, :, None], after[np.arange(len(role)), role][:, None] + extra, IMPOSSIBLE)
    rerole = after[:, FOLLOWING] + REROLE + extra
    least = once = np.minimum(np.minimum(delete, keep), rerole)
    for _ in range(2):  # at most two turns are worth inserting at one place
        once = np.minimum(least, once[:, FOLLOWING] + INSERT)
    return np.stack([delete, once[:, FOLLOWING] + INSERT, keep, rerole]), once


def least_paths(blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Costs, ranks and least audits of blocks, for each state before (row) and after (column) a block.

    Ranks order the audits that start in one state of a block.
    """
    sizes = np.array([len(b) for b in blocks])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    symbols = np.zeros((sizes + 1).sum(), np.int64)
    for at, block in zip(first, blocks, strict=True):
        symbols[at : at + len(block)] = block

    cost = np.full((len(symbols), 4, 4), IMPOSSIBLE)
    cost[first + sizes] = np.where(np.eye(4, dtype=bool), 0, IMPOSSIBLE)
    letter = np.zeros(cost.shape, np.int64)
    node = np.arange(cost.size).reshape(cost.shape)
    pointer = node.copy()
    for back in range(1, sizes.max(initial=0) + 1):
        at = (first + sizes - back)[sizes >= back]
        each, cost[at] = edit_costs(symbols[at], cost[at + 1])
        best = (each == cost[at]).argmax(0)
        kept = np.broadcast_to(node[at + 1, symbols[at] % 4][:, None], best.shape)
        letter[at] = best + 1
        pointer[at] = np.choose(best, [node[at + 1], node[at][:, FOLLOWING], kept, node[at + 1][:, FOLLOWING]])

    # An edit's letter leads from a node to one node only, so the least first half of an audit fixes where its second half starts.
    letter, pointer = letter.ravel(), pointer.ravel()
    rank, length, doubled = letter, (letter > 0).astype(np.int64), [pointer]
    while (length[pointer] > 0).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointer = pointer[pointer]
        doubled.append(pointer)

    starts = node[first].ravel()
    lengths = length[starts]
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.repeat(starts, lengths)
    for bit, pointers in enumerate(doubled):
        at = np.where(place >> bit & 1, pointers[at], at)
    text = LETTERS[letter[at]].tobytes().decode("ascii")
    ends = np.cumsum(lengths)
    audits = [text[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
    return cost[first].reshape(-1, 16), rank[starts].reshape(-1, 16), [audits[i : i + 16] for i in range(0, len(audits), 16)]


def paths_of_block(symbols: pd.Series) -> pd.DataFrame:
    """Costs, ranks and audits of each block of turns."""
    blocks, parts, at = list(symbols), [], 0
    while at < len(blocks):
        end, nodes = at, 0
        while end < len(blocks) and (end == at or nodes + 16 * len(blocks[end]) < MOST_NODES):
            nodes += 16 * (len(blocks[end]) + 1)
            end += 1
        costs, ranks, audits = least_paths(blocks[at:end])
        parts.append(pd.DataFrame({"cost": list(costs), "rank": list(ranks), "audit": audits}))
        at = end
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"cost": [], "rank": [], "audit": []})


def chained(costs: np.ndarray, ranks: np.ndarray) -> tuple[int, list[int], str]:
    """The cheapest, then least, way through the blocks of a conversation: its cost, the pair of states for each block, the ending."""
    left = [ENDING_COST]
    for cost in costs[::-1]:
        left.append((cost + left[-1]).min(1))
    state, picks = START, []
    for cost, rank, rest in zip(costs, ranks, left[-2::-1], strict=True):
        total = cost[state] + rest
        end = int(np.where(total == total.min(), rank[state], np.iinfo(np.int64).max).argmin())
        picks.append(4 * state + end)
        state = end
    return int(left[-1][START]), picks, ENDING[state]


def chain_of_conversation(costs: pd.Series, ranks: pd.Series) -> pd.DataFrame:
    """The way through all blocks of each conversation."""
    found = [chained(c.reshape(-1, 4, 4), r.reshape(-1, 4, 4)) for c, r in zip(costs, ranks, strict=True)]
    return pd.DataFrame(found, columns=["cost", "picks", "ending"])


def edits_of_block(audits: pd.Series, symbols: pd.Series, picks: pd.Series) -> pd.Series:
    """The turns that each block keeps or gains: place of the turn in its block (-1: inserted), edit and new role (NULL: its own)."""
    names, found = {USER: "user", ASSISTANT: "assistant"}, []
    for audit, block, pick in zip(audits, symbols, picks, strict=True):
        state, source, edits = pick // 4, 0, []
        for edit in audit:
            if edit == "K":
                state = int(block[source] % 4)
                edits.append({"source": source, "edit": edit, "role": None})
            elif edit != "D":
                state = int(FOLLOWING[state])
                edits.append({"source": source if edit == "R" else -1, "edit": edit, "role": names[state]})
            source += edit != "I"
        found.append(edits)
    return pd.Series(found)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with their place `at` from 1 on, number of copies and faults, without the texts.

    Turns are ordered by number (NULL first), ties by role, then text.
    """
    seen = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    turns = conversations.select(
        "conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"), F.substring("text", 1, 32).alias("opening"),
        (seen == "").alias("blank"), (~F.substring(seen, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    distinct = turns.groupBy(*turns.columns).agg(F.count(F.lit(1)).alias("copies"))
    numbered = sequence_number(
        distinct,
        keys=["conv_id"],
        buckets=[("_known", F.col("turn").isNotNull()), ("_turn", F.col("turn")), ("_role", F.col("role")), ("_opening", F.substring("opening", 1, 4))],
        within_bucket=[F.col("opening"), F.col("digest")],
        name="at",
    )
    return numbered.drop("opening")


def cleaned(conversations: DataFrame) -> DataFrame:
    """The columns that count, with NULL roles and texts as one space. Turns without conv_id belong to no conversation."""
    blank = F.lit(" ")
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )


def in_order(block: str, *fields: Column) -> Column:
    """Aggregate: the fields of all rows of a group as structs sorted by `block`."""
    return F.sort_array(F.collect_list(F.struct(block, *fields)))


def repair_blocks(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row for each block of its turns.

    Columns: conv_id, block, runs (its distinct turns with copies), symbols,
    counts of faults, audit (copies left out), pick (states before and after),
    and cost and illegal of the whole conversation.
    """
    turns = saved(ordered_turns(cleaned(conversations)))
    firsts = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    turns = turns.join(firsts, ["conv_id", "at"], "left").withColumn("again", F.col("first").isNull())
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    condition = F.when(F.col("blank") | F.col("again"), UNWANTED).when(F.col("cut"), CUT_SHORT).otherwise(SOUND)
    sound = ~F.col("blank") & ~F.col("again")
    grouped = (
        turns.withColumn("symbol", (role + 4 * condition).cast("int"))
        .groupBy("conv_id", F.floor((F.col("at") - 1) / TURNS_OF_BLOCK).cast("int").alias("block"))
        .agg(
            in_order("at", *map(F.col, ("symbol", "copies", "turn", "role", "digest"))).alias("runs"),
            F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
            F.sum(F.when(sound, F.col("copies") - 1).when(~F.col("blank"), F.col("copies")).otherwise(0)).alias("duplicate"),
            F.sum((sound & F.col("cut")).cast("int")).alias("truncated"),
            F.sum(F.col("copies") - 1).alias("copies"),
        )
        .withColumn("symbols", F.transform("runs", lambda run: run.symbol))
    )
    blocks = saved(grouped.withColumn("paths", F.pandas_udf(paths_of_block, PATHS)("symbols")))

    roles = F.transform("symbols", lambda s: s % 4)
    legal = F.array(*[F.lit(4 * a + b) for a, b in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))])
    pairs = F.zip_with(F.slice("roles", 1, F.size("roles") - 1), F.slice("roles", 2, F.size("roles")), lambda a, b: 4 * a + b)
    inside = blocks.withColumn("roles", roles).select(
        "conv_id", "block", "paths", "copies",
        F.size(F.filter(pairs, lambda pair: ~F.array_contains(legal, pair))).alias("illegal"),
        F.element_at("roles", 1).alias("opens"), F.element_at("roles", -1).alias("closes"),
    )
    whole = inside.groupBy("conv_id").agg(
        in_order("block", F.col("paths.cost").alias("cost"), F.col("paths.rank").alias("rank"), F.col("opens"), F.col("closes")).alias("parts"),
        F.sum(F.col("illegal") + F.col("copies")).alias("illegal"),
        F.sum("copies").alias("copies"),
    )
    chain = F.pandas_udf(chain_of_conversation, CHAIN)(F.flatten("parts.cost"), F.flatten("parts.rank"))
    seams = F.zip_with(
        F.slice("parts.closes", 1, F.size("parts") - 1), F.slice("parts.opens", 2, F.size("parts")), lambda a, b: 4 * a + b
    )
    picked = whole.withColumn("chain", chain).select(
        "conv_id",
        (F.col("chain.cost") + DELETE * F.col("copies")).alias("cost"),
        (F.col("illegal") + F.size(F.filter(seams, lambda pair: ~F.array_contains(legal, pair)))).alias("illegal"),
        F.col("chain.ending").alias("ending"), F.size("parts").alias("blocks"), F.posexplode("chain.picks").alias("block", "pick"),
    )
    ending = F.when(F.col("block") == F.col("blocks") - 1, F.col("ending")).otherwise("")
    return blocks.drop("copies").join(picked, ["conv_id", "block"]).select(
        "conv_id", "block", "runs", "symbols", "blank", "duplicate", "truncated", "illegal", "cost", "pick",
        F.concat(F.element_at("paths.audit", F.col("pick") + 1), ending).alias("audit"),
    )


def repaired_turns(conversations: DataFrame, blocks: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, block and place (their order), turn (NULL if inserted), role, text, edit.

    `blocks` is what repair_blocks found for the same conversations.
    """
    edits_of = F.pandas_udf(edits_of_block, EDITS)
    edits = blocks.select("conv_id", "block", "runs", F.posexplode(edits_of("audit", "symbols", "pick")).alias("place", "edit"))
    run = F.when(F.col("edit.source") >= 0, F.get("runs", F.col("edit.source")))
    edits = edits.select("conv_id", "block", "place", "edit", run.alias("run")).select(
        "conv_id", "block", "place", F.col("edit.edit").alias("edit"), F.col("edit.role").alias("new_role"), "run.turn", "run.role", "run.digest"
    )
    keys = ["conv_id", "turn", "role", "digest"]
    texts = (
        cleaned(conversations).withColumn("digest", F.unhex(F.sha2("text", 256)))
        .groupBy(*keys).agg(F.first("text").alias("text")).select(*[F.col(k).alias(f"_{k}") for k in keys], "text")
    )
    same = [edits[k].eqNullSafe(texts[f"_{k}"]) if k == "turn" else edits[k] == texts[f"_{k}"] for k in keys]
    return edits.join(texts, same, "left").select(
        "conv_id", "block", "place", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )


def digest_of_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines `role:text`, joined by newlines.

    A digest needs its lines one after the other, so a conversation streams
    through one task. Only the running digest is held in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].tolist(), batch["line"].tolist(), strict=True):
                if conv == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    lines = turns.select("conv_id", "block", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    in_turn = lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").select("conv_id", "line")
    return in_turn.mapInPandas(run, "conv_id bigint, repaired_sha256 string")


def audit_with_copies() -> Column:
    """The audit of a block with a D for each further copy of a turn, which follows the turn's own edit."""
    consumed = F.regexp_extract_all("audit", F.lit("I*[DKR]"), F.lit(0))
    copied = F.zip_with(consumed, "runs.copies", lambda edits, copies: F.concat(edits, F.repeat(F.lit("D"), (copies - 1).cast("int"))))
    return F.concat(F.array_join(copied, ""), F.regexp_extract("audit", "I*$", 0))


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repair of every conversation in `conv_ids` (column conv_id).

    conv_id, gaps (missing numbers between the first and the last turn), blank,
    duplicate, truncated, illegal (neighbouring roles that may not follow one
    another), cost, audit, repaired_sha256. A turn counts for its first fault
    only. Ids without any turn get zeros, an empty audit and the digest of an
    empty text; repeated and NULL ids are dropped. Other columns are ignored.
    """
    blocks = saved(repair_blocks(conversations))
    summary = blocks.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        *[F.max(c).alias(c) for c in ("illegal", "cost")],
        F.array_join(F.transform(in_order("block", audit_with_copies().alias("audit")), lambda part: part.audit), "").alias("audit"),
    )
    gaps = conversations.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    digests = digest_of_turns(repaired_turns(conversations, blocks))
    report = conv_ids.select("conv_id").where("conv_id IS NOT NULL").distinct()
    for part in (gaps, summary, digests):
        report = report.join(part, "conv_id", "left")
    return report.select(
        "conv_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
