"""Secret scanning: fixed credential patterns, widened by formats learned from their matches.

The values that the fixed patterns find serve as labelled credentials. Their
characters, reduced to classes, are followed through a growing automaton, one
for each kind, whose statistically compatible states are merged. One more
automaton is learned from the words and numbers of ordinary text. Every other
long token is scored under all of them. It is reported if it looks as likely as
known credentials do, and more like one than like words, dates or names strung
together.

All values and all texts are counted, where they lie. Only the counts, whose
number depends on the automaton and not on the table, come together.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.lineage import saved

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Order of kinds among spans with the same start; `learned` is what the automata add.
KINDS = ("assign", "access", "hex", "learned")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Character classes of the automata: hexadecimal and other letters apart, digits alike, signs as they are.
CLASSES = str.maketrans({
    **dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
    **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"),
})
#: Stands for the end of a string among character classes.
END = "\n"
#: Characters that states are compared by.
AHEAD = 4
#: Shares closer than this count as equal, however many strings tell them apart. With `RARE`, it bounds the number of states.
ALIKE = 0.05
#: A state of its own needs this share of all strings. Rarer ones are counted in the first state.
RARE = 0.003
UNSEEN = 1e-4
#: Examples that the shares over all states count for in one state.
LEAN = 5
#: What ordinary tokens are strung together from: words in any case, numbers and signs.
RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+|[+/_=-]")
WORD = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]+(?!\w)")
#: Runs that any text may hold. They make up a tenth of the examples, as a small table may lack some.
COMMON_RUNS = ("word", "Word", "WORD", "7", "12", "365", "2024", "-", "_", "/")


@dataclass
class State:
    """A state of the automaton: how often strings passed, ended and went on from here, and the next state by character class."""

    passed: int = 0
    ended: int = 0
    taken: Counter[str] = field(default_factory=Counter)
    moves: dict[str, State] = field(default_factory=dict)


Values = list[str] | Counter[str] | DataFrame


def follow(
    values: Iterable[tuple[str, int]], moves: list[dict[str, int]], latest: set[tuple[int, str]] | None = None
) -> Counter[tuple[int, str, str]]:
    """What follows in each state, and after each character class by which strings leave the known states.

    `values` are strings of character classes and their numbers. A string is
    followed up to the first class without a move. Keys are the state, that
    class or '', and the next classes. A place where a string leaves is counted
    under that class alone. With the `latest` moves, those found since the
    strings were last followed, only what comes after them is counted.
    """
    seen = Counter()
    for value, number in values:
        state, value, fresh = 0, value + END, latest is None
        for at, symbol in enumerate(value):
            if symbol != END and symbol not in moves[state]:
                seen[state, symbol, value[at + 1 : at + 1 + AHEAD]] += number
                break
            if fresh:
                seen[state, "", value[at : at + AHEAD]] += number
            if symbol == END:
                break
            fresh = fresh or (state, symbol) in latest
            state = moves[state][symbol]
    return seen


def follow_everywhere(
    values: DataFrame, moves: list[dict[str, int]], latest: set[tuple[int, str]] | None = None
) -> Counter[tuple[int, str, str]]:
    """The same for a DataFrame of `value` and `number`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["value"], batch["number"], strict=True))
        seen = follow(rows, moves, latest)
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["state", "symbol", "ahead", "number"])

    counts = values.mapInPandas(count, "state int, symbol string, ahead string, number long")
    return Counter({tuple(row[:3]): row[3] for row in counts.groupBy("state", "symbol", "ahead").agg(F.sum("number")).collect()})


def add(state: State, ahead: str, number: int) -> None:
    """Add strings that go on by `ahead` to the tree below a state."""
    for symbol in ahead:
        state.passed += number
        if symbol == END:
            state.ended += number
            return
        state.taken[symbol] += number
        state = state.moves.setdefault(symbol, State())
    state.passed += number


def differ(a: int, n: int, b: int, m: int, width: float) -> bool:
    """Whether two shares are further apart than `ALIKE` and the Hoeffding bound allow."""
    return abs(a / n - b / m) > max(ALIKE, width * (1 / math.sqrt(n) + 1 / math.sqrt(m)))


def compatible(a: State, b: State, width: float) -> bool:
    """Whether two states continue alike, as far as their trees go and enough strings reach to tell."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if min(a.passed, b.passed) < 4 or not (a.ended or a.taken) or not (b.ended or b.taken):
            continue
        if differ(a.ended, a.passed, b.ended, b.passed, width):
            return False
        for symbol in a.moves.keys() | b.moves.keys():
            if differ(a.taken[symbol], a.passed, b.taken[symbol], b.passed, width):
                return False
            x, y = a.moves.get(symbol), b.moves.get(symbol)
            if x and y:
                pairs.append((x, y))
    return True


@dataclass
class Automaton:
    """The first state, and the share of each character class and of ends ('') among all examples."""

    root: State
    shares: dict[str, float]

    def likelihood(self, value: str) -> float:
        """Mean log likelihood of a value's characters, its end included.

        States that few examples passed lean on the shares over all states.
        """
        state, total = self.root, 0.0
        for symbol in [*value.translate(CLASSES), ""]:
            seen = state.taken[symbol] if symbol else state.ended
            total += math.log((seen + LEAN * self.shares.get(symbol, UNSEEN)) / (state.passed + LEAN))
            state = state.moves.get(symbol, state)
        return total / (len(value) + 1)


def infer_automaton(values: Values, width: float = 0.9, common: tuple[str, ...] = ()) -> Automaton:
    """Follow the values from the first state on, and lead each new move to the first compatible state or to a new one.

    Each round follows all values as far as the moves are known, and counts
    what the rounds before did not reach. The last one finds every move known,
    so by then all values are counted to their ends, and once. `common` strings
    are added, as a tenth of all.
    """
    if isinstance(values, DataFrame):
        count = partial(follow_everywhere, values)
    else:
        classes = Counter()
        for value, number in Counter(values).items():
            classes[value.translate(CLASSES)] += number
        count = partial(follow, classes.items())
    states, moves, latest = [State()], [{}], None
    usual = [(value.translate(CLASSES), 1) for value in common]
    strings = 0
    while True:
        seen = count(moves, latest)
        # In the first round, every string is seen in the first state, and once.
        strings = strings or seen.total()
        for key, number in follow(usual, moves, latest).items():
            seen[key] += number * max(1, strings // (9 * len(common)))
        new = defaultdict(State)
        for (state, symbol, ahead), number in seen.items():
            add(states[state], (symbol + ahead)[:AHEAD], number)
            if symbol:
                add(new[state, symbol], ahead, number)
        if not new:
            break
        known = list(states)
        for (state, symbol), below in sorted(new.items(), key=lambda move: (-move[1].passed, move[0])):
            rare = below.passed < RARE * strings
            match = 0 if rare else next((i for i, other in enumerate(known) if compatible(other, below, width)), len(known))
            if match == len(known):
                known.append(below)
                moves.append({})
            moves[state][symbol] = match
        # The next round counts what follows in the new states.
        states += [State() for _ in known[len(states) :]]
        latest = set(new)
    for state, onward in zip(states, moves, strict=True):
        state.moves = {symbol: states[to] for symbol, to in onward.items()}
    counts = sum((state.taken for state in states), Counter({"": sum(state.ended for state in states)}))
    return Automaton(states[0], {symbol: n / counts.total() for symbol, n in counts.items()})


def likelihood_as_runs(runs: Automaton, value: str) -> float:
    """Mean log likelihood of a value's characters if it is strung together from runs."""
    return sum(runs.likelihood(run) * (len(run) + 1) for run in RUN.findall(value)) / (len(value) + 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns' matches."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def ordinary_runs(texts: Iterable[tuple[str, list[tuple[int, int, int]]]]) -> Counter[str]:
    """The runs of ordinary text, as character classes. Each text comes with its base spans, which are left out."""
    chunks, runs = Counter(), Counter()
    for text, known in texts:
        parts, at = [], 0
        for start, _, end in sorted(known):
            parts.append(text[at:start])
            at = max(at, end)
        chunks.update(" ".join([*parts, text[at:]]).split())
    for chunk, number in chunks.items():
        for word in WORD.findall(chunk):
            for run in RUN.findall(word.translate(CLASSES)):
                runs[run] += number
    return runs


def learn_ordinary(texts: list[str] | DataFrame) -> Automaton:
    """Automaton of the runs in ordinary text, from a list or from a DataFrame's `value` and `number` of each run."""
    return infer_automaton(texts if isinstance(texts, DataFrame) else ordinary_runs((text, base_spans(text)) for text in texts), common=COMMON_RUNS)


@dataclass
class Grammar:
    """Automaton of one kind and the least likelihood of a value of that kind."""

    automaton: Automaton
    least: float
    shortest: int

    def accepts(self, value: str, ordinary: float) -> bool:
        """Whether a value looks like this kind, and more so than like ordinary text."""
        if len(value) < self.shortest:
            return False
        likely = self.automaton.likelihood(value)
        return likely >= self.least and likely > ordinary


@dataclass
class Formats:
    """What secrets look like, and ordinary tokens."""

    grammars: list[Grammar]
    ordinary: Automaton

    def secret(self, value: str) -> bool:
        """Whether a token is more likely a secret than something ordinary."""
        ordinary = likelihood_as_runs(self.ordinary, value)
        return any(grammar.accepts(value, ordinary) for grammar in self.grammars)


def learn_grammars(examples: dict[str, list[str]], least_examples: int = 20) -> list[Grammar]:
    """One automaton for each kind with `least_examples` distinct values.

    Three quarters of the values train it. The others set the threshold: the
    likelihood that 95 % of them reach.
    """
    grammars = []
    for kind in KINDS[:3]:
        values = sorted(set(examples.get(kind, ())), key=lambda x: hashlib.md5(x.encode()).digest())
        if len(values) >= least_examples:
            checked = values[::4]
            automaton = infer_automaton([x for i, x in enumerate(values) if i % 4])
            scores = sorted(map(automaton.likelihood, checked))
            grammars.append(Grammar(automaton, scores[len(scores) // 20], min(map(len, values))))
    return grammars


def learned_spans(text: str, known: list[tuple[int, int, int]], formats: Formats) -> list[tuple[int, int, int]]:
    """Long tokens with a digit, outside the known spans, that look like secrets."""
    if not formats.grammars:
        return []
    found, ranges, at = [], sorted((a, b) for a, _, b in known), 0
    for m in TOKEN.finditer(text):
        while at < len(ranges) and ranges[at][1] <= m.start():
            at += 1
        value = m[0]
        free = at == len(ranges) or ranges[at][0] >= m.end()
        if free and any(c.isdigit() for c in value) and formats.secret(value):
            found.append((m.start(), 3, m.end()))
    return found


def learn_grammars_everywhere(examples: DataFrame, least_examples: int = 20) -> list[Grammar]:
    """The same from a DataFrame of `kind`, `checks`, `value` as character classes and `number` of distinct values."""
    sizes = examples.groupBy("kind").agg(F.sum("number"), F.min(F.length("value"))).collect()
    sizes = {kind: (number, shortest) for kind, number, shortest in sizes}
    grammars = []
    for kind in KINDS[:3]:
        number, shortest = sizes.get(kind, (0, 0))
        if number >= least_examples:
            values = examples.where(F.col("kind") == kind)
            automaton = infer_automaton(values.where("not checks"))
            likelihood = F.pandas_udf(lambda values, known=automaton: values.map(known.likelihood), "double")
            # Rounded, the likelihoods are few enough to find their exact share on any table.
            scores = values.where("checks").select(F.round(likelihood("value"), 4).alias("score"), "number")
            least = scores.agg(F.percentile("score", F.lit(0.05), F.col("number"))).first()[0]
            grammars.append(Grammar(automaton, least if least is not None else 0.0, shortest))
    return grammars


def fit_formats(documents: DataFrame, sample: int | None = None) -> Formats:
    """Learn credential formats from all distinct matches of each fixed pattern in `documents`, and ordinary tokens from all texts.

    A quick trial may ask for a `sample` of so many matches of each pattern.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts = set(), [(text, base_spans(text)) for text in batch["text"]]
            for text, known in texts:
                for start, kind, end in known:
                    found.add((KINDS[kind], ASSIGN.match(text, start)[2] if kind == 0 else text[start:end], 1))
            runs = [("ordinary", run, number) for run, number in ordinary_runs(texts).items()]
            yield pd.DataFrame([*found, *runs], columns=["kind", "value", "number"])

    found = documents.select("text").where("text is not null").mapInPandas(collect, "kind string, value string, number long")
    found = found.groupBy("kind", "value").agg(F.sum("number").alias("number"))
    if sample is not None:
        order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
        found = found.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= sample) | (F.col("kind") == "ordinary"))
    classes = F.translate("value", "".join(map(chr, CLASSES)), "".join(CLASSES.values()))
    examples = saved(
        found.groupBy("kind", (F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("checks"), classes.alias("value"))
        .agg(F.sum(F.when(F.col("kind") == "ordinary", F.col("number")).otherwise(1)).alias("number"))
    )
    secrets, ordinary = examples.where("kind != 'ordinary'"), examples.where("kind = 'ordinary'")
    return Formats(learn_grammars_everywhere(secrets), learn_ordinary(ordinary))


def all_spans(text: str | None, formats: Formats) -> tuple[list, list]:
    """Base spans and all spans of a text, each by start, then kind. Base spans of two kinds may overlap."""
    base = sorted(base_spans(text)) if text else []
    return base, sorted(base + learned_spans(text, base, formats)) if text else []


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of `folder`.

    One row for each row of documents: doc_id, the number of matches of each
    fixed pattern, base_sha256 over their spans, and all spans as
    kind:start:end in code points. NULL and empty texts have none.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    formats = fit_formats(documents)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, every = all_spans(text, formats)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Documents with every secret replaced by `mark`; n_chars, if there, follows the new text."""
    formats = fit_formats(documents)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            _, spans = all_spans(text, formats)
            parts, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if spans else text

        return texts.map(clean, na_action="ignore")

    clean = documents.withColumn("text", redact("text"))
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
