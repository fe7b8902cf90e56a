"""Page, conversation and vector jobs over small inputs made up for the tests."""

from __future__ import annotations

import fnmatch
import time

import numpy as np
from pyspark.sql import functions as F

from emporia.llm.main_text import article_path, extract_main_text, extract_text, parse
from emporia.llm.preferences import format_preferences
from emporia.llm.url_filter import GlobAutomaton, filter_urls
from emporia.llm.vector_search import search_top_k
from emporia.llm.warc_archive import link_revisits, parse_record, read_archives, write_archives


def test_automaton_agrees_with_plain_globs():
    draw = np.random.default_rng(1)
    texts = ["".join(draw.choice(list("ab."), draw.integers(0, 12))) for _ in range(300)]
    globs = ["".join(draw.choice(list("ab.*?"), draw.integers(1, 7))) for _ in range(40)]
    expected = [next((i for i, g in enumerate(globs) if fnmatch.fnmatchcase(t, g)), -1) for t in texts]
    assert GlobAutomaton(globs).first_match(texts).tolist() == expected


def test_url_rules(spark):
    cases = {
        "http://WWW.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/?x": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.org/x.net/es/": ("a.org", "/x.net/es/", None, "allow"),
        "https://b.net/es/#t": ("b.net", "/es/", "net/es/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = filter_urls(spark.createDataFrame([(u,) for u in cases], "url string")).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == cases


def test_search_is_exact_with_ties(spark):
    draw = np.random.default_rng(2)
    rows = draw.integers(-3, 4, (9000, 6))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    found = search_top_k(vectors, F.col("vec_id") % 500 == 0, k=5).orderBy("query_id", "rank").collect()
    scores = rows[::500] @ rows.T
    expected = []
    for q, line in zip(range(0, 9000, 500), scores.tolist()):
        best = sorted((-s, i) for i, s in enumerate(line) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://h/{i}", f"<p>{'text é ' * (i % 40)}{i % 50}</p>") for i in range(300)] + [(900, None, None), (901, "u\r\nX: y", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(link_revisits(df).repartition(3), str(tmp_path / "archives"))
    found = {r["record_id"]: r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    holder = {html or "": i for i, _, html in pages}
    assert len(found) == len(pages)
    for i, _, html in pages:
        r, payload = found[f"urn:page:{i}"], (html or "").encode()
        same = holder[html or ""]
        assert r["error"] is None and r["payload_bytes"] == len(payload)
        assert r["refers_to"] == (None if same == i else f"urn:page:{same}")
        assert r["payload"] == (payload if same == i else None)
    assert parse_record(b"WARC/1.1\r\nWARC-Type: x\r\n\r\n")["error"]


def test_preference_pair(spark):
    one = [("user", "hi"), ("assistant", "yes")]
    pairs = spark.createDataFrame(
        [(1, one, [("user", "hi"), ("assistant", "no")]), (2, one, one), (3, None, one)],
        "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>",
    )
    found = {r["pair_id"]: r for r in format_preferences(pairs).collect()}
    first, start, length = found[1], *found[1]["chosen_learnt"][0]
    assert first["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert first["chosen"][start : start + length] == "yes<|im_end|>\n" and "no" in first["rejected"]
    assert found[2]["chosen"] == found[2]["rejected"] == "" and found[3]["prompt_turns"] == 0


def test_main_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class='ad'>buy</div><article><h1>Head</h1>"
        "<p>One &amp; two<br>three<p>Four  <b>five</b></p><script>if(a<b){'</p>'}</script><form>send</form></article>"
        "<div class='comments'><p>a very long comment that outweighs all of the article by far, and more</p></div><footer>f</footer>"
    )
    rows = [(1, "http://h/1", page), (2, "http://h/2", None), (3, None, ""), (4, "http://h/4", "<nav>only</nav>")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "Head\nOne & two three\nFour five", 2: "", 3: "", 4: ""}


def main_text(page: str) -> list[str]:
    """Blocks of a page that is alone on its host."""
    return extract_text(page, article_path(*parse(page))).split("\n")


def test_the_whole_article_is_kept_around_its_longest_part():
    intro, method = "intro " * 170, "method " * 130
    parts = f"<section class=intro><p>{intro}</section><section class=method><p>{method}</section>"
    whole = [intro.strip(), method.strip()]
    assert main_text(f"<body><article>{parts}</article><div>other</div>") == whole
    assert main_text(f"<body><main>{parts}</main><div>other</div>") == whole
    assert main_text(f"<body><div class=post>{parts}</div><ul><li><a href=x>link</a></ul>") == whole
    lead = f"<article><h1>Title</h1><p>Lead<div class=body><p>{intro}</div></article>"
    assert main_text(f"<body>{lead}") == ["Title", "Lead", intro.strip()]


def test_names_and_forms_around_or_within_the_article_do_not_drop_it():
    long = "<p>" + "words of the article " * 20
    text = long[3:].strip()
    for start in ("<div class='layout has-sidebar'>", "<form>", "<div id=search>", "<header>"):
        assert main_text(f"<body>{start}<div class=sidebar>menu</div><article>{long}</article>") == [text]
    for start in ("<div class='layout has-sidebar'>", "<form>", "<div id=search>", "<main><div class=widget>"):
        assert main_text(f"<body><nav>menu</nav>{start}<div class=post>{long}</div>") == [text]
    work = f"<article>{long}<h2 id=search>Search</h2><section id=related-work><p>Others</section><div class=share>Share</div>"
    assert main_text(f"<body>{work}</article>") == [text, "Search", "Others"]


def test_comments_do_not_count_as_the_article():
    comments = "<div class=comments>" + "<article class=comment><p>a comment made up for the test</article>" * 9 + "</div>"
    assert main_text(f"<body><article><p>Short{comments}</article>") == ["Short"]
    assert main_text(f"<body><article><p>Short</article>{comments}") == ["Short"]


def test_quotes_open_a_value_only_after_the_equals_sign():
    for start in ("<img alt=Bob's src=x>", "<img alt = 'a > b'>", '<img alt="a > b">', '<img alt="x"">', "<img alt=a'b=\">"):
        assert main_text(f"<body><article><p>{start}First it's gone</p><p>It's back</p></article>") == ["First it's gone", "It's back"]
    assert main_text('<body><article><p><b data-class="comment" title="class=comment">kept</b></article>') == ["kept"]


def test_parts_of_an_article_may_be_called_a_discussion_or_a_notice():
    long = "words of a part " * 20
    for start in ("<section class=discussion>", "<div class=notice>"):
        part = f"<article><p>{long}{start}<h2>Results</h2><p>{long}"
        assert main_text(f"<body>{part}</article>") == [long.strip(), "Results", long.strip()]
    # short notices and comments of readers, made up for the test
    for apart in ("<div class=notice>We use cookies</div>", f"<div class=discussion><ul><li>{long}</ul></div>",
                  f"<div class=discussion><div class=comment>{long}</div></div>"):
        assert main_text(f"<body><article><p>{long}{apart}</article>") == [long.strip()]


def test_broken_pages_take_time_in_proportion_to_their_length():
    n = 100_000
    for page in ("<div>" * n + "</b></i>text" * n, "<b>" * n + "<p>text</p>" * n, "<main>" * n + "text", "<div><b>" * n + "text</p>" * n):
        start = time.process_time()
        assert "text" in extract_text(page, None)
        assert time.process_time() - start < 20
