"""Toxicity, personal data and page text on rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm import html_text, personal_data, toxicity

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "phone": 9 <= len(digits) <= 15}[kind]


def test_interactions_decide_where_single_words_cannot(spark):
    # Made-up data: a rude word or a group alone is harmless, both together are not.
    rng = random.Random(1)
    rows = []
    for i in range(900):
        rude, group = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["table", "river", "green", "walk", "seven"]) for _ in range(12)]
        words += ["rotten"] * rude + ["villagers"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(rude and group), "clash"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, features string")
    model = toxicity.fit(docs, docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    scored = toxicity.score(docs, model).where("doc_id % 3 = 0").collect()
    right = sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert right / len(scored) >= 0.95 and {r["features"] for r in scored} == {"clash"}


def test_without_two_labels_nothing_is_toxic(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit(odd_docs, labels)
    rows = toxicity.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and {r["toxicity"] for r in rows} == {0.0}


@pytest.fixture(scope="module")
def private_texts():
    # Invented people and numbers.
    return [None, "", "write to a.b@mail.example.org..c@d.ef or x@y and 10.0.0.300, 1.2.3.4.5.6.7.8 é 255.255.255.255",
            "card 4539 1488 0343 6467 or 4539148803436468, call +1 (202) 555-0143 or +44.", "😀 +49 30 1234567 a@b.co",
            "phone 202-555-0143 or jane (at) mail (dot) com", "1" * 3000 + " " + "a" * 20000, "9@9.9.9.9.9 +1+2 345 678 901 2"]


def test_base_spans_match_the_plain_patterns(spark, private_texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(private_texts)],
                                 "doc_id int, text string, spans string").repartition(3)
    proposed = personal_data.propose(docs)
    rows = personal_data.decide(proposed, personal_data.train(proposed)).collect()
    assert len(rows) == len(private_texts)
    for row in rows:
        text = row["text"] or ""
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert [tuple(s) for s in row["base_spans"]] == expected
        assert {tuple(s) for s in row["spans"]} >= set(expected)


def test_national_numbers_are_proposed_in_every_spelling(spark):
    # Invented numbers; no text but the second holds a hyphen.
    texts = ["call 202.555.0143 now", "call 202-555-0143 now", "call (202) 555.0143 now", "call 202 555.0143 now"]
    rows = personal_data.propose(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["proposed"] if s["kind"] == "phone"] for r in rows} == {
        t: [t[5:-4]] for t in texts}


def test_masked_texts_keep_everything_else(spark):
    docs = spark.createDataFrame([("é a@b.co, then 1.2.3.4!",), ("nothing here",), (None,)], "text string")
    proposed = personal_data.propose(docs)
    found = personal_data.decide(proposed, personal_data.train(proposed))
    masked = found.select(personal_data.mask(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r["text"] for r in masked} == {"é <email>, then <ip>!", "nothing here", None}


def test_estimated_reliabilities_follow_the_agreeing_labelers():
    # Three labelers agree; the last one votes against them.
    votes = [((1, 1, 1, -1), 90), ((-1, -1, -1, 1), 90), ((1, 1, -1, -1), 10), ((0, 0, 0, 1), 1)]
    likely = personal_data.estimate(votes)
    assert likely[0] > 0.95 and likely[1] < 0.05 and likely[2] > 0.5 and likely[3] < 0.5


def test_page_text_is_the_article(spark):
    body = "The river rose in spring and the mill stood still for nine long days before anyone came to look at it."
    page = f"""<!doctype html><html><head><title>no</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
      <div class="cookie-notice">We use cookies to make this page better for everyone who reads it.</div>
      <article><h1>Mill &amp; river</h1><p>{body}<br>More&nbsp;  text<p><b>{body}</p><div class=ad>Buy now</div></article>
      <section id="comments"><p>{body} I was there too.</p></section><aside>{body}</aside>
      <form><label>Name</label><input></form><footer>&copy; mill.example</footer></body></html>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<nav><a>x</a></nav>", "old")],
                                  "page_id int, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {1: f"Mill & river\n{body} More text\n{body}", 2: "", 3: "", 4: ""}


def test_markup_that_browsers_forgive_keeps_the_article(spark):
    # Made-up pages: unclosed paragraphs, a layout class, readers' posts, links inside the article.
    body = "The river rose in spring and the mill stood still for nine long days before anyone came to look at it again."
    pages = {
        f"<body><p class=share>Share this<p>{body}<ul><li>{body}<li>{body}</ul>": [body] * 3,
        f"<body><div class='page no-sidebar'><h1>Mill</h1><p>{body}</p></div>": ["Mill", body],
        f"<body><article><h1>Mill</h1><p>{body}</p></article><div class=user-posts><p>Anna</p><p>{body}</p></div>": ["Mill", body],
        f"<table><tr><td class=menu>Home<td>{body}<tr><td>{body}</table>": [body] * 2,
        "<div>" * 2000 + f"<p>{body}</p>" + "</div>" * 2000: [body],
        "<body>" + f"<p>{body}</p>" * 3000: [body] * 3000}
    rows = html_text.extract_text(spark.createDataFrame([(html,) for html in pages], "html string")).collect()
    assert {r["html"]: r["text"].split("\n") for r in rows} == pages


def test_neighbouring_blocks_decide(spark):
    # The same made-up heading, before links to other pages and before a paragraph.
    tree = html_text.train_block_tree(spark)
    body = "The river rose in spring and the mill stood still for nine long days before anyone came to look at it again."
    links = "<ul><li><a href=/a>The other mill by the lake</a><li><a href=/b>Why rivers rise in spring</a></ul>"
    before = f"<article><p>{body}</p><h3>More stories</h3>"
    assert html_text.main_text(f"{before}{links}</article>", tree) == body
    assert html_text.main_text(f"{before}<p>{body}</p></article>", tree) == f"{body}\nMore stories\n{body}"
