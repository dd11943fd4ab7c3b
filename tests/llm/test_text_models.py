"""Learned operators: held-out accuracy on small invented corpora, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retentio.llm import credentials, language, mixing, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def corpus():
    """Invented sentences from two small vocabularies; every fifth text holds one of two insults."""
    rng = random.Random(1)
    words = {"aa": "the stone river walks under green light".split(), "bb": "der große Fluß läuft über grünes Licht".split()}
    rows = []
    for i in range(400):
        lang = "aa" if i % 3 else "bb"
        sentences = [" ".join(rng.choices(words[lang], k=8)) for _ in range(4)]
        if i % 5 == 0:
            sentences[rng.randrange(4)] += rng.choice([" blockhead", " nitwit"])
        rows.append((i, ". ".join(sentences), lang, "s", 0.0))
    return rows


ODD = [(1000, None, None, None, None), (1001, "", "aa", "s", 1.0), (1002, "12 34 !!", None, "s", 1.0), (1002, "12 34 !!", None, "s", 1.0)]


def test_toxic_sentences_are_found_from_document_labels(spark, corpus):
    documents = spark.createDataFrame(corpus + ODD, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    text = "a calm line. you blockhead of a river. another calm line"
    score, found = model.score(text)
    assert score > 0.5 and [text[a:b] for a, b, _ in found] == [" you blockhead of a river"]
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert ids == sorted([i for i, *_ in corpus if i % 5] + [r[0] for r in ODD])


def test_toxicity_without_labels_keeps_everything(spark, corpus):
    documents = spark.createDataFrame(corpus[:5], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents, labels).count() == 5


def test_languages_of_unseen_texts(spark, corpus):
    filters = language.fit_languages(spark.createDataFrame(corpus[:200] + ODD, DOCUMENTS))
    assert all(filters.predict(text)[0] == lang for _, text, lang, *_ in corpus[200:])
    assert [filters.predict(text)[0] for text in (None, "", "12 !")] == ["und"] * 3
    assert filters.predict("漢字")[1] == 0.0
    assert language.build_filters([], []).predict("words") == ("und", 0.0)


def test_learned_formats_add_secrets_but_no_words():
    """The keys are made up for the test."""
    rng = random.Random(2)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(200)]
    formats = credentials.Formats(credentials.learn_grammars({"access": keys}), credentials.learn_ordinary(["Words as they come."]))
    unknown = "ASIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    text = f"{keys[0]} and {unknown} but no internationalisation2 or 2024-01-01_report"
    base, spans = credentials.all_spans(text, formats)
    assert [text[a:b] for a, _, b in base] == [keys[0]]
    assert [text[a:b] for a, _, b in spans] == [keys[0], unknown]
    assert credentials.all_spans(None, formats) == ([], [])


def test_rare_kinds_of_secrets_are_learned_beside_frequent_ones(spark):
    """The keys are made up for the test."""
    rng = random.Random(3)
    rows = [("".join(rng.choices("0123456789abcdef", k=32)),) for _ in range(3000)]
    rows += [("AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)),) for _ in range(40)]
    formats = credentials.fit_formats(spark.createDataFrame(rows, "text string"), sample=100)
    assert [g.shortest for g in formats.grammars] == [20, 32]


def test_formats_are_learned_from_every_document(spark):
    """The keys are made up for the test."""
    rng = random.Random(4)
    rows = [(f"plain words {''.join(rng.choices('0123456789abcdef', k=32))}",) for _ in range(3000)]
    formats = credentials.fit_formats(spark.createDataFrame(rows, "text string"))

    def strings(automaton: credentials.Automaton) -> int:
        states, known = [automaton.root], {}
        while states:
            state = states.pop()
            if id(state) not in known:
                known[id(state)] = state.ended
                states += state.moves.values()
        return sum(known.values())

    assert 2100 < strings(formats.grammars[0].automaton) < 2400
    assert strings(formats.ordinary) >= 6000


def test_ordinary_tokens_are_no_secrets():
    """Formats learned from random passwords find others, but not words, dates and names. All values are made up for the test."""
    rng = random.Random(7)
    password = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", k=rng.randrange(16, 40)))
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgk", k=rng.randrange(2, 12))) for _ in range(1500)]
    text = " ".join(word.capitalize() if i % 9 == 0 else word for i, word in enumerate(words))
    formats = credentials.Formats(credentials.learn_grammars({"assign": [password() for _ in range(400)]}), credentials.learn_ordinary([text]))
    ordinary = [
        "covid-19-vaccination-programme", "Boeing737MaxAircraft", "2024-01-01-2024-12-31", "123e4567-e89b-12d3-a456-426614174000",
        "src/main/java/App2Config", "IMG_20240101_123456",
    ]
    assert [token for token in ordinary if formats.secret(token)] == []
    unknown = [password() + "7" for _ in range(200)]
    assert sum(map(formats.secret, unknown)) >= 180
    assert credentials.all_spans(f"see {ordinary[0]} or {unknown[0]}", formats)[1] == [(38, 3, 38 + len(unknown[0]))]


def test_automaton_shares_add_up():
    """From every state, the examples end or go on by some character."""
    automaton = credentials.infer_automaton(["ab12", "ab34", "zz", "a-b-c-d", "a-b-c-d-e", ""] * 10)
    states, seen = [automaton.root], set()
    while states:
        state = states.pop()
        if id(state) not in seen:
            seen.add(id(state))
            assert state.passed == state.ended + state.taken.total() and state.taken.keys() >= state.moves.keys()
            states += state.moves.values()


def test_learning_counts_each_character_once(monkeypatch):
    """However many rounds the automaton takes to grow. The keys are made up for the test."""
    rng = random.Random(5)
    keys = [f"{rng.choice(('key', 'ID'))}-{''.join(rng.choices('0123456789abcdef', k=rng.randrange(8, 20)))}" for _ in range(300)]
    rounds, follow = [], credentials.follow

    def counted(*args):
        rounds.append(follow(*args))
        return rounds[-1]

    monkeypatch.setattr(credentials, "follow", counted)
    automaton = credentials.infer_automaton(keys)
    assert sum(seen.total() for seen in rounds) == sum(len(key) + 1 for key in keys)
    assert automaton.root.passed == len(keys) and len([seen for seen in rounds if seen]) > 3


def test_redaction_keeps_columns_and_counts(spark):
    """The password is made up for the test."""
    rows = [(1, 'x password = "abcdefghijkl1" y', 30), (2, None, None), (3, "plain", 5)]
    clean = credentials.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"))
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(1, 'x [SECRET]" y', 13), (2, None, None), (3, "plain", 5)]


def test_rates_meet_the_targets(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(1, 900), [p := rng.random(), 1 - p]) for _ in range(2000)]
    members = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    rate = mixing.fit_rates(members, [0.7, 0.3])
    rated = [(t, p, r) for t, p, r in members.select("tokens", "posterior", rate(F.col("posterior"))).collect()]
    total = sum(t for t, *_ in rows)
    assert min(r for *_, r in rated) >= 0
    assert sum(t * p[0] * r for t, p, r in rated) / total == pytest.approx(0.7, abs=0.01)
    assert sum(t * p[1] * r for t, p, r in rated) / total == pytest.approx(0.3, abs=0.01)
    empty = members.limit(0)
    assert empty.select(mixing.fit_rates(empty, [1.0, 1.0])(F.col("posterior"))).count() == 0
