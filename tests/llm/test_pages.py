"""Page operators against brute force and on pages with known article text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from odd_documents import prose

from smogwatch.llm import page_text, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "allow"), ("org", "/fr/", "allow"), ("example.net", "/en/", "block"),
         ("net", "/en/x", "allow"), ("example.net", "/e", "block"), ("b.a.example.net", "", "block"), ("net", "/fr/a-long-path", "allow")]


def judge_slowly(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), action, h + p) for h, p, action in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[:1:-1] if fitting else (None, "allow")))


@pytest.mark.parametrize("ranges", [1, 4, 37])
def test_url_rules(spark, ranges):
    draw = random.Random(4)
    hosts = ["example.net", "www.EXAMPLE.net", "a.example.net", "b.a.example.net", "ample.net", "net", "x.org", "org", "example-net", "", "netx", "é.net"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/en/', '/en/x?y=/fr/', '/fr/#a', '/fr/a-long-path/x', '/en', '/f', '?q=://b', '#/en/'])}" for _ in range(300)]
    urls += ["http://www.example.net/en/hot"] * 150 + [None, "", "no scheme", "://", "a\nb://org/fr/\nx", "HTTP://x.org/fr/"]
    pages = spark.createDataFrame([(n // 2, url, 1) for n, url in enumerate(urls)], "page_id long, url string, part int")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    found = url_rules.apply_url_rules(pages, rules, ranges=ranges).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((n // 2, *judge_slowly(url))) for n, url in enumerate(urls))
    assert url_rules.apply_url_rules(pages.limit(0), rules).count() == 0


def test_blocks_of_badly_closed_pages():
    blocks = page_text.read_blocks(
        "<title>no</title><body><div class='Post-Body'><p>One &amp; <b>two</b>\n three<p>four<br>five<script>no()</script>"
        "<ul><li>six<li><a href=x>seven</a></div>eight &#233;</span><style>no")
    assert [block.text for block in blocks] == ["One & two three", "four five", "six", "seven", "eight é"]
    assert blocks[0].path == ("body", "div", "post", "body", "p")
    assert [block.linked for block in blocks] == [0, 0, 0, 1, 0]
    assert page_text.read_blocks(None) == page_text.read_blocks("<p> </p>") == []
    head = "<html><head>\n<meta charset=utf-8><title>no <b>no</b></title>\n<noscript><img src=x>no</noscript><style>no</style>\n"
    for start in ("<p>", "<div><p>", "<a href=x></a>", "<img src=x>", "", "</head><p>", "<body><p>", "<title>no<p>"):
        blocks = page_text.read_blocks(head + start + "one<script>no()</script><p>two")
        assert [block.text for block in blocks] == ["one", "two"], start
        assert "head" not in blocks[0].path


def test_gradients_match_differences():
    draw = random.Random(8)
    blocks, labels = page_text.lay_out_page([prose(1, 200)], draw)
    page, labeller = page_text.features(blocks[:7]), page_text.Labeller()
    labels = labels[:7]
    labeller.weights = {name: w.astype(np.float64) for name, w in labeller.weights.items()}

    def loss() -> float:
        p = labeller.probabilities([page])[0]
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).sum() / len(labels) ** 0.5)
    grads = labeller.gradients(page, labels)
    for name, w in labeller.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        kept, step = w[at], 1e-4
        w[at] = kept + step
        above = loss()
        w[at] = kept - step
        below = loss()
        w[at] = kept
        assert np.isclose((above - below) / (2 * step), grads[name][at], rtol=2e-2, atol=1e-3), name


def test_labeller_on_held_out_layouts():
    texts, draw = [prose(n, 150) for n in range(60)], random.Random(77)
    labeller = page_text.train_labeller(texts)
    right = total = 0
    for _ in range(150):
        blocks, labels = page_text.lay_out_page([prose(1000 + total % 50, 150)], draw)
        right += ((labeller.probabilities([page_text.features(blocks)])[0] > 0.5) == (labels > 0.5)).sum()
        total += len(labels)
    assert right / total > 0.95


def test_article_text_of_pages(spark):
    def page(n: int) -> str:
        return (f"<html><head><title>t</title></head><body><nav><a href='/'>{prose(n, 2)}</a><a href='/b'>{prose(n + 1, 1)}</a></nav>"
                f"<article><h1>{prose(n + 2, 5)}</h1><p>{prose(n + 3, 60)}.</p><p>{prose(n + 4, 45)}.</p></article>"
                f"<footer>{prose(n + 5, 6)}</footer></body></html>")
    rows = [(n, f"http://x/{n}", page(10 * n), "x") for n in range(40)] + [(50, None, None, "x"), (51, "u", "", "x"), (None, "u", page(3), "x")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    expected = {n: "\n\n".join((prose(10 * n + 2, 5), prose(10 * n + 3, 60) + ".", prose(10 * n + 4, 45) + ".")) for n in range(40)}
    assert sum(texts[n] == expected[n] for n in expected) >= 38
    assert texts[50] == texts[51] == ""
    assert all(row.n_chars == len(row.text) for row in found)


def test_short_paragraphs_stay(spark):
    """Short paragraphs, also of numbers or of words that no other page has, belong to the article; a long footer does not."""
    def short(n: int) -> list[str]:
        return [prose(n, 4), prose(n + 1, 50), f"{n}{n} 4556 {n}, {n}7.", prose(n + 2, 1), f"qx{n}zz vv{n}.", prose(n + 3, 8), prose(n + 4, 30)]
    rows = [(n, "u", f"<html><body><nav><ul><li><a href='/'>{prose(n, 2)}</a><li><a href='/b'>{prose(n + 1, 1)}</a></ul></nav><div class=ad>{prose(n, 12)}</div>"
                     f"<article><h1>{n} {n}</h1>{''.join(f'<p>{text}</p>' for text in short(10 * n))}</article><footer>{prose(n + 5, 25)}.</footer></body></html>")
            for n in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in page_text.extract_main_text(pages).collect()}
    assert found == {n: "\n\n".join((f"{n} {n}", *short(10 * n))) for n in range(100)}
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_training_reads_sampled_pages_whole(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(page_text, "train_labeller", lambda texts: learned.extend(texts) or page_text.Labeller())
    styles = "<style>" + "p { margin: 0 }\n" * 3000 + "</style>"
    rows = [(n, "u", f"<html><head>{styles}</head><body><p>{prose(n, 30)}</p><p>{prose(n + 50, 30)}</p></body></html>") for n in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    page_text.extract_main_text(pages)
    assert learned == sorted(prose(n + k, 30) for n in range(5) for k in (0, 50))
    learned.clear()
    page_text.extract_main_text(pages, train_chars=100)
    assert sum(map(len, learned)) == 500
