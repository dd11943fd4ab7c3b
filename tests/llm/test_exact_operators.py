"""Operators with an exact part, compared with plain Python versions on small and odd rows."""

from __future__ import annotations

import random
import re
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.llm import benchmark_overlap, components, host_reputation, line_frequency, near_duplicates, page_text, personal_data
from retentio.llm.shingles import shingle_set

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact copies, edited copies, repeated lines, white space of all kinds, and empty ones."""
    rng = random.Random(4)
    found = [None, "", " \t\n", "one", "One two three", "x y z x y z x y z x y z", "a\x0bb\x0cc d \n\n a\x0bb"]
    for _ in range(12):
        base = words(rng, 60)
        found += [" ".join(base), " ".join(base).upper()]
        for edits in (1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            found.append("\n".join(copy))
    return found


def shingles(text: str | None, n: int) -> set:
    parts = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
    parts = [re.sub("[A-Z]", lambda m: m[0].lower(), p) for p in parts]
    return {tuple(parts[i : i + n]) for i in range(max(1, len(parts) - n + 1))} if parts else set()


def pairwise_groups(texts: list) -> tuple[dict, dict]:
    """Shingle sets and groups by comparing every text with every other one."""
    sets = {i: shingles(t, 4) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return sets, group


def test_near_duplicates_equal_pairwise_comparison(spark, texts):
    rows = list(enumerate(texts)) + [(len(texts) - 1, texts[-1]), (None, texts[-1])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    sets, group = pairwise_groups(texts)
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_variants_of_one_template_are_compared_in_blocks(spark, monkeypatch):
    """Many texts share most of a template, and some are linked with few others only."""
    rng = random.Random(8)
    template = words(rng, 80)
    far = [list(template) for _ in range(6)]
    variants = []
    for n in range(150):
        text = list(far[n % 6])
        for _ in range(rng.choice((0, 1, 3, 4, 6))):
            text[rng.randrange(80)] = words(rng, 1)[0]
        if n < 6:
            far[n] = text
        variants.append(" ".join(text))
    monkeypatch.setattr(near_duplicates, "BLOCK", 1500)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string"), words=4)
    group = pairwise_groups(variants)[1]
    assert 1 < len(set(group.values())) < len(variants)
    assert {row["doc_id"]: row["component_id"] for row in got.collect()} == group


def test_blocks_of_equal_size_are_compared_across():
    rng = random.Random(9)
    bases = [" ".join(words(rng, 60)) for _ in range(4)]
    rows = [(2 * i + side, base + " end" * side, side) for i, base in enumerate(bases) for side in (0, 1)]
    block = pd.DataFrame(rows, columns=["id", "text", "block"])
    block["component"] = block["id"]
    block["signature"] = [near_duplicates.fingerprint(text, 4)[-1] for text in block["text"]]
    found = near_duplicates.block_links(block, 4, 80, 1e-7)
    assert {tuple(sorted(x)) for x in found.itertuples(index=False)} == {(0, 1), (2, 3), (4, 5), (6, 7)}


def test_shingle_sizes(texts):
    assert [len(shingle_set(t, 5)) for t in texts] == [len(shingles(t, 5)) for t in texts]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(components.connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_quality_measures_equal_plain_counts(spark, texts):
    rows = [(i, None if i % 4 == 0 else "s", t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for row in line_frequency.judge_quality(documents).collect():
        text = texts[row["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(found) < 10 or 100 * len(covered) > 20 * len(found))


def test_boilerplate_documents_are_rejected(spark):
    rng = random.Random(5)
    notice = "All rights are reserved by the people who made this page in a long year"
    rows = [(i, "s", f"{notice}\n{' '.join(words(rng, 40))}") for i in range(30)] + [(99, "s", f"{notice}\nshort end"), (99, "s", f"{notice}\nshort end")]
    judged = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"] for r in judged.collect() if not r["kept"]} == {99}


def test_frequent_lines_do_not_depend_on_the_size_of_the_source(spark):
    rng = random.Random(9)
    notice = "This line stands in eleven documents"
    rows = [(i, "s", f"{' '.join(words(rng, 20))}\n{notice if i < 11 else ' '.join(words(rng, 5))}") for i in range(1000)]
    judged = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"] for r in judged.where("frequent_chars > 0").collect()} == set(range(11))


def test_frequent_lines_are_taken_out_of_the_text(spark):
    rng = random.Random(8)
    notice = "Printed on page {} of the yearly report"
    bodies = [[" ".join(words(rng, 12)) for _ in range(3)] for _ in range(12)]
    rows = [(i, "s", "\n".join([a, notice.format(i), "", b, c])) for i, (a, b, c) in enumerate(bodies)]
    rows += [(50, "other", notice.format(1) + "\n" + " ".join(bodies[0])), (51, "s", None), (52, "s", notice.format(7))]
    judged = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = {r["doc_id"]: (r["text"], r["kept"]) for r in judged.collect()}
    assert got == {i: (f"{a}\n\n{b}\n{c}", True) for i, (a, b, c) in enumerate(bodies)} | {50: (rows[12][2], True), 51: (None, False), 52: ("", False)}


def test_lines_of_figures_stay(spark):
    rng = random.Random(10)
    rows = [(i, "s", "\n".join(" ".join(str(rng.randrange(10_000)) for _ in range(6)) for _ in range(5))) for i in range(40)]
    rows += [(100 + i, "s", f"2024-01-{i:02} open {i} close {i + 1}\n" + " ".join(words(rng, 20))) for i in range(20)]
    judged = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"]: r["text"] for r in judged.collect()} == {i: text for i, _, text in rows}


def test_hosts_are_grouped_by_owner(spark):
    hosts = ["10.0.0.1", "192.168.0.1:80", "[::1]:80", "a.b.co.uk:8080", "x.example.org", "localhost", ""]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select(host_reputation.registered_domain(F.col("host")), host_reputation.suffix(F.col("host")))
    assert [tuple(r) for r in rows.collect()] == [
        ("10.0.0.1", "ip"), ("192.168.0.1", "ip"), ("[::1]", "ip"), ("b.co.uk", "uk"), ("example.org", "org"), ("localhost", "localhost"), ("", ""),
    ]


def test_personal_data_equals_plain_patterns(spark):
    """Addresses and numbers are made up for the test."""
    texts = [
        None, "", "mail ann@example.org, or a@b.c_d@e.f and x@y", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.2.3.04", "é 4111 1111 1111 1111 4111-1111",
        "call +1 (555) 010-7788 or +12", "1" * 40, "+1 555 010 77 88 +1 555 010 77 88",
        "1.2.3.2024 and 10.0.0.1200 and 1000.1.1.1 and 1.2.3.0004",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            total = sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return {"ip": all(int(x) <= 255 for x in value.split(".") if x.isdigit()), "phone": 10 <= len(digits) <= 15}.get(kind, True)

    got = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for doc_id, spans in got.select("doc_id", personal_data.written("base")).collect():
        want = sorted(
            (m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, texts[doc_id] or "") if valid(kind, m[0])
        )
        assert spans == ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in want)


def test_trees_find_numbers_that_no_pattern_matches(spark):
    """Names and numbers are made up for the test."""
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = []
    for i in range(400):
        line = [" ".join(words(rng, 5)) for _ in range(4)]
        rows.append((i, f"{line[0]} call +{rng.choice([1, 44, 49])} {digits(3)} {digits(3)} {digits(4)} {line[1]} in {rng.randrange(1900, 2030)} {line[2]} "
                        f"{digits(2)} times, {line[3]} ann{digits(2)}@mail.org and {digits(1)}.{digits(1)} percent, order #{digits(5)}"))
    rows += [(1000, "please call 0170 555 3138 today"), (1001, "in 1984 there were 12 of 300 left, 99.5 percent"), (1002, "order #12345"), (1003, None)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    added = found.select("doc_id", F.explode(F.filter("spans", lambda x: x["kind"] == 4)).alias("x")).select("doc_id", "x.start", "x.end")
    assert [tuple(r) for r in added.collect()] == [(1000, 12, 25)]


def test_trees_learn_from_every_candidate(spark):
    """Three known numbers among 100,000 others are enough to learn from. All are made up for the test."""
    known = F.col("id") % 40_000 == 1
    value = F.when(known, F.concat(F.lit("+1 555 010 "), F.col("id") + 1000)).otherwise(F.concat(F.lit("#"), F.col("id")))
    span = F.struct(value.alias("value"), F.lit("see ").alias("before"), known.alias("known"))
    score, _ = personal_data.fit_trees(spark.range(100_000).select(F.array(span).alias("loose")))
    assert "case when" in score


@pytest.mark.parametrize("block", [2, 256])
def test_loose_candidates_know_what_they_touch(spark, block, monkeypatch):
    monkeypatch.setattr(personal_data, "BLOCK", block)
    rng = random.Random(3)
    pieces = ["a@b.cd", "1.2.3.4", "+1 555 010 77 88", "12", "x9", "4111 1111 1111 1111", "word", ",", "7-8"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(60)]
    rows = personal_data.with_spans(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    for row in rows:
        assert all(row.text[x.start : x.end] == x.value for x in [*row.base, *row.loose])
        assert [x.known for x in row.loose] == [any(b.start < x.end and x.start < b.end for b in row.base) for x in row.loose]


def test_texts_with_very_many_addresses(spark):
    text = " ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(60_000))
    start = time.perf_counter()
    spans = personal_data.with_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(F.size("base"), F.element_at("base", -1)["end"]).first()
    assert tuple(spans) == (60_000, len(text)) and time.perf_counter() - start < 60


def test_benchmark_items_are_found_despite_small_edits(spark):
    rng = random.Random(6)
    items = [words(rng, 40) for _ in range(5)]
    edited = [*items[1][:3], "changed", *items[1][4:]]
    texts = [
        " ".join(words(rng, 30) + items[0] + words(rng, 30)), " ".join(edited).upper() + "!", " ".join(items[2][:20] + words(rng, 40)),
        " ".join(words(rng, 80)), None, "",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, "too short"), (10, None)], "item_id long, text string")
    found = benchmark_overlap.leaked_items(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1)}
    assert benchmark_overlap.leaked_items(documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_without_blanks_and_with_two_texts(spark):
    chinese = "春天的河水流过石桥桥下的船夫唱着很老的歌"
    thai = "แม่น้ำไหลผ่านสะพานหินในฤดูใบไม้ผลิ"
    rng = random.Random(12)
    first, second = words(rng, 20), words(rng, 20)
    texts = [f"前言。{chinese}！后记", f"{thai} x", "河水 桥下", " ".join(words(rng, 5) + second), " ".join(first[:10] + second[:10])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, chinese), (2, thai), (3, " ".join(first)), (3, " ".join(second))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.leaked_items(documents, benchmark).collect()} == {(0, 1), (1, 2), (3, 3)}


def test_benchmark_items_with_a_changed_end_or_start_are_all_found(spark):
    """Each copy keeps 28 of the item's 34 shingles, a similarity of 0.82."""
    rng = random.Random(7)
    items = [words(rng, 38) for _ in range(400)]
    copies = [x[:32] + words(rng, 6) if i % 2 else words(rng, 6) + x[6:] for i, x in enumerate(items)]
    documents = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.leaked_items(documents, benchmark).collect()}
    assert found <= {(i, i) for i in range(400)}
    assert len(found) >= 396


def test_url_rules_and_reputation(spark):
    urls = [
        (1, "http://A.Example.org/es/x?q"), (2, "https://example.org/en/12"), (3, "http://shop.com/fr/"), (4, "http://shop.com#/de/"),
        (5, None), (6, "no address"), (7, "http://notexample.org/es/"),
    ] + [(i, "http://bad.net/page") for i in range(100, 140)] + [(i, "http://good.net/page") for i in range(200, 240)]
    outcomes = spark.createDataFrame([(i, i < 200) for i in [*range(100, 130), *range(200, 230)]] + [(5, None)], "page_id long, bad boolean")
    rows = host_reputation.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), outcomes).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(urls)
    assert got[1] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3] == ("shop.com", "/fr/", "com/fr/", "allow")
    assert got[4][:3] == ("shop.com", "", None)
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][2:] == ("org/", "allow")
    assert got[139][3] == "block" and got[239][3] == "allow"


def test_sites_under_a_country_suffix_are_apart(spark):
    hosts = ["a.bad.co.uk", "b.bad.co.uk:8080", "new.bad.co.uk", "www.good.co.uk", "new.good.co.uk", "x.shop.com", "co.uk"]
    domains = spark.createDataFrame([(h,) for h in hosts], "host string").select(host_reputation.registered_domain(F.col("host"))).collect()
    assert [d for d, in domains] == ["bad.co.uk", "bad.co.uk", "bad.co.uk", "good.co.uk", "good.co.uk", "shop.com", "co.uk"]
    urls = [(100 * k + i, f"http://{'new' if i == 99 else f's{i % 5}'}.site{k}.co.uk/") for k in range(8) for i in range(100)]
    outcomes = spark.createDataFrame([(i, i < 100) for i, _ in urls if i % 100 != 99], "page_id long, bad boolean")
    judged = host_reputation.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), outcomes, rules=(("allow", "org", "/"),))
    assert {r["page_id"] for r in judged.where("verdict = 'block' and host like 'new.%'").collect()} == {99}


def test_main_text_of_pages():
    page = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
      <div id="cookie-notice">We use cookies, and more cookies, and many others.</div><nav><ul><li>Home<li>News</ul></nav>
      <div class="content"><h1>Head &amp; line</h1><p>First, a   long sentence, with commas.<p>Second&nbsp;<b>one</b>, also with
      commas, and more.<div class="ad">Buy, buy, buy!</div><ul><li>a<li>b</ul></div>
      <div class="comments"><p>I, for one, disagree.</p></div><footer>&copy; me</footer></body></html>"""
    assert page_text.main_text(page) == "Head & line\nFirst, a long sentence, with commas.\nSecond one, also with commas, and more.\na\nb"
    assert [page_text.main_text(x) for x in (None, "", "<p>", "bare &lt; text")] == ["", "", "", "bare < text"]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_heading_and_lead_beside_a_long_text_are_kept(tag):
    long = [f"Sentence {i} is long, with commas, and it goes on for a while, as texts do." for i in range(20)]
    body = "".join(f"<p>{x}</p>" for x in long)
    page = f"<body><nav>Home</nav><{tag}><h1>Title</h1><p>A lead.</p><div class=body>{body}</div><p>The end.</p></{tag}><footer>me</footer></body>"
    assert page_text.main_text(page).split("\n") == ["Title", "A lead.", *long, "The end."]
