"""Quality rules, URL filters, main text and toxicity on small made-up inputs."""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql import functions as F

from shoplake.llm.main_text import extract_main_text, main_text, path_scores
from shoplake.llm.quality_rules import Risk, choose_cutoffs, judge_quality, log_binomial_tail, with_measures
from shoplake.llm.toxicity import fit_chain, score_texts
from shoplake.llm.url_filters import absolute, judge_pages, judge_urls
from tests.llm.conftest import sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_version(docs_of, rng):
    texts = {
        0: None, 1: "", 2: " \n\x0b\n ", 3: "a", 4: "a a a", 5: "a a a a a", 6: "é|é <b> é|é <b> é|é <b>",
        7: "x y z\nx y z\n\n q\n q", 8: "no break\x1cspace \U0001f600", 9: sentence(rng, 4000), 10: "w " * 3000,
    }
    rows = with_measures(docs_of(texts).withColumn("words", F.lit(0))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: measures(t) for i, t in texts.items()}


def test_binomial_tail_is_exact(spark):
    n, k, p = 400, 7, 0.03
    expected = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    row = spark.range(1).select(log_binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p)).first()
    assert math.isclose(math.exp(row[0]), expected, rel_tol=1e-9)


def test_rules_reject_junk_only_where_labels_prove_it_safe(docs_of, spark, rng):
    good = {i: sentence(rng, 60) for i in range(1500)}
    junk = {i: " ".join(w + "###" for w in sentence(rng, 60).split()) for i in range(1500, 1600)}
    docs = docs_of(good | junk)
    other = docs_of({2000: junk[1500]}).withColumn("lang", F.lit(None).cast("string"))
    labels = spark.createDataFrame(
        [(i, int(i < 1500)) for i in range(1550)] + [(None, 1), (3, None)], "doc_id bigint, quality int"
    )
    kept = {r.doc_id: r.kept for r in judge_quality(docs.union(other), labels).collect()}
    assert all(kept[i] for i in good) and not any(kept[i] for i in junk)
    assert kept[2000]  # its language has no labels, so no rule is switched on
    few = choose_cutoffs(with_measures(docs), labels.where("doc_id < 100"), Risk())
    assert few.collect() == []
    assert judge_quality(docs.limit(0), labels).collect() == []


RULES = [("Bad.example", "/", "block"), ("ok.bad.example", "/a", "allow"), ("bad.example", "/a", "block")]


def test_longest_rule_wins_and_aliases_follow(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    links = [
        ("http://alias.example/1", "http://bad.example/x"),
        ("http://far.example/", "http://alias.example/1"),
        ("http://mixed.example/", "http://bad.example/y"),
        ("http://mixed.example/", "http://ok.bad.example/abc"),
        (None, "http://bad.example/"),
    ]
    urls = {
        "http://bad.example/x": ("bad.example/", "block"),
        "http://ok.bad.example/abc?q": ("ok.bad.example/a", "allow"),
        "http://notbad.example/": (None, "allow"),
        "http://alias.example/1": (None, "block"),
        "http://far.example/": (None, "block"),
        "https://far.example?utm_source=x": (None, "block"),
        "http://mixed.example/": (None, "allow"),
        "nowhere": (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in [*urls, None, "nowhere"]], "url string")
    rows = judge_urls(pages, rules, spark.createDataFrame(links, "source string, target string")).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == urls and len(rows) == len(urls)


def test_links_are_read_from_pages(spark):
    pages = [
        (1, "https://a.example/p", '<link href="/q?a=1&amp;b=2" rel="canonical">'),
        (2, "https://a.example/q?a=1&b=2", None),
        (3, "https://b.example", '<META HTTP-EQUIV=refresh CONTENT="0; URL=http://bad.example/z">'),
        (4, None, '<link rel="canonical" href="http://bad.example/">'),
        (3, "https://b.example", ""),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("rule", F.lit(1))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = sorted((r.page_id, r.host, r.path, r.verdict) for r in judge_pages(table, rules).collect())
    assert rows == [
        (1, "a.example", "/p", "allow"),
        (2, "a.example", "/q", "allow"),
        (3, "b.example", "", "block"),
        (3, "b.example", "", "block"),
        (4, "", "", "allow"),
    ]


def test_relative_targets_count_from_the_page(spark):
    bases = ["http://h.example/a/x.html", "http://h.example/a/b/?q=/c/d#e/f", "https://h.example", "http://h.example/a/../b/c"]
    hrefs = """b.html ./b.html ../b.html ../../../b . ./ .. ../ ../.. b/./c/../d/ b/.. /c/./d/../e /c?x=../y b?x=a/../b
        b#a/../b ?page=2 #part .hidden ..b b.. //other.example/a http://other.example/a/b""".split()
    pairs = spark.createDataFrame([(base, href) for base in bases for href in hrefs], "base string, href string")
    rows = pairs.select("base", "href", absolute(F.col("href"), F.col("base")).alias("target")).collect()
    assert {(r.base, r.href): r.target for r in rows} == {(b, h): urljoin(b, h) for b in bases for h in hrefs}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home, start.</a></ul></nav>
<div id="main"><div class="post"><h1>A headline</h1><p>First, a long  paragraph &amp; more of it, with <b>bold</b> words.
<p>Second one; also long, and ends here.<br>After the break.</p><!-- no --><div class="ad">Buy, now!</div><p>.</p></div>
<section id="comments"><p>I disagree, strongly, with all of this. Really. And I go on, and on.</p></section></div>
<form><p>Subscribe</p></form><aside>See also</aside><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_furniture_out():
    assert main_text(PAGE).split("\n") == [
        "A headline",
        "First, a long paragraph & more of it, with bold words.",
        "Second one; also long, and ends here.",
        "After the break.",
        ".",
    ]


def test_main_text_keeps_all_sections_of_an_article():
    def part(name, n):
        return [f"{name} {i} goes on for a while, with a comma, and ends here." for i in range(n)]

    def section(tag, texts):
        return f"<{tag}>" + "".join(f"<p>{text}</p>" for text in texts) + f"</{tag}>"

    long, short = part("Opening", 10), part("Closing", 3)
    menu = "<div><a href=/>Home</a> <a href=/a>About</a></div>"
    for tag in ("section", "div"):
        both = f"{section(tag, long)}<h2>More</h2>{section(tag, short)}"
        for page in (f"<main>{both}</main>", f"<div>{both}</div>", both):
            assert main_text(f"<html><body>{menu}{page}{menu}</body></html>").split("\n") == [*long, "More", *short]
    # An article stands for itself, also inside the main element.
    page = f"<main>{section('article', long)}{section('section', short)}</main>"
    assert main_text(page).split("\n") == long


PROSE = [f"Sentence {i} of the article goes on for a while, with a comma, and ends here." for i in range(8)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in PROSE)


def test_head_ends_without_its_end_tag():
    for page in (
        f"<html><head><title>T</title><meta charset=utf-8><body><article>{PARAGRAPHS}</article></body></html>",
        f"<head><link rel=x><div>{PARAGRAPHS}</div>",
    ):
        assert main_text(page).split("\n") == PROSE
    assert main_text("<head><title>T</title>Only text.") == "Only text."


def test_names_around_the_article_do_not_hide_it():
    side = "<div class='sidebar'><p>Read this too, please.</p></div><div class=comments><p>First! Nice, thanks.</p></div>"
    whole = f"<article><h1>Title</h1>{PARAGRAPHS}</article>"
    plain = f"<h1>Title</h1>{PARAGRAPHS}"
    widgets = "".join(f"<div class='elementor-widget text'>{part}</div>" for part in ("<h1>Title</h1>", PARAGRAPHS))
    names = ("layout with-sidebar", "no-ads content", "related-studies", "search-result-page", "comments-open")
    for name in names:
        for inner in (whole, plain):
            assert main_text(f"<body><div class='{name}'>{inner}{side}</div></body>").split("\n") == ["Title", *PROSE]
    for page in (f"<main>{widgets}</main>{side}", f"<form action=/>{whole}{side}</form>", f"<article>{widgets}</article>"):
        assert main_text(f"<body>{page}</body>").split("\n") == ["Title", *PROSE]
    # Long comments and adverts stay out, also beside an article of one line or none.
    for name in ("comment-list", "ad", "cookie-notice"):
        for text in ("Short, but all there is.", ""):
            page = f"<body><article><p>{text}</p></article><div class={name}>{PARAGRAPHS}</div></body>"
            assert main_text(page) == text


def test_time_grows_with_page_length_only():
    def seconds(page: str) -> float:
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    for unit in ("<a ", "<div>text, ", "<p>a <b", "<a \">\"", "<!-- ", "<li>a, b"):
        assert seconds(unit * 16_000) < 8 * seconds(unit * 4_000) + 0.2


def test_path_scores_equal_a_plain_version(rng):
    paths = [("body#1", f"div#{i}", tag) for i in range(2, 6) for tag in ("p", "li")]
    blocks = [(rng.choice(paths), "".join(rng.choice("ab .,") for _ in range(rng.randint(1, 80)))) for _ in range(60)]
    order = list(dict.fromkeys(path for path, _ in blocks))
    texts = {path: [text for p, text in blocks if p == path] for path in order}
    stops = {path: sum(text.count(".") + text.count(",") for text in texts[path]) for path in order}
    length = {path: sum(map(len, texts[path])) for path in order}
    ratio = [length[p] / len(texts[p]) * ((stops[p] + 1) / len(texts[p])) ** 0.5 for p in order]
    padded = [ratio[0], *ratio, ratio[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]
    limit = sum(smooth) / len(smooth) / 2
    fused = [value * length[p] if value >= limit else 0 for p, value in zip(order, smooth)]
    scores, prose = path_scores(blocks)
    assert list(scores) == order
    assert all(math.isclose(scores[p], f / sum(fused), abs_tol=1e-12) for p, f in zip(order, fused))
    assert prose == {p for p, f in zip(order, fused) if f > 0 and stops[p] >= len(texts[p])}


def test_main_text_of_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<p>cut <b", 4: "plain < text", 5: "<script>x", 6: "<p>" + "long, " * 50_000}
    table = spark.createDataFrame([(i, None, h, 0) for i, h in pages.items()], "page_id int, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert got == {1: "", 2: "", 3: "cut <b", 4: "plain < text", 5: "", 6: ("long, " * 50_000).strip()}
    assert extract_main_text(table.limit(0)).collect() == []
    assert extract_main_text(table.union(table)).count() == 2 * len(pages)


def test_chain_finds_held_out_toxic_texts(spark, rng):
    rude = ["meanword", "rudeword", "nastyword"]  # stand-ins for insults

    def text(toxic: bool, loud: bool) -> str:
        words = sentence(rng, 40).split() + toxic * [rng.choice(rude)] + loud * ["loudword"]
        return " ".join(words)

    rows = [(i, text(i % 4 == 0, i % 8 < 2), int(i % 8 < 2), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, loud int, toxic int")
    chain = fit_chain(table.where("doc_id < 600"), ("loud", "toxic"))
    held_out = table.where("doc_id >= 600").union(spark.createDataFrame([(9999, None, 0, 0)], table.schema))
    scores = {r.doc_id: r.p_toxic for r in score_texts(held_out, chain).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows[600:]]
    assert sum(right) >= 0.95 * len(right) and scores[9999] < 0.5
