"""Page text on made-up pages whose article is known, with and without markup that names it."""

from __future__ import annotations

import random

import pytest

from refinery.llm import page_text

PAGES = "page_id long, url string, html string, text string, n_chars string"


def made_up_page(rng: random.Random, around: str = "article") -> tuple[str, str]:
    """A page and its article text."""

    def words(least, most):
        return " ".join(rng.choice("stone river green window carry seven little under morning paper".split()) for _ in range(rng.randint(least, most)))

    menu = "".join(f"<li><a href='/{k}'>{words(1, 2)}</a></li>" for k in range(rng.randint(3, 7)))
    parts = [words(4, 9), *(words(2, 60) for _ in range(rng.randint(2, 8)))]
    body = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{part}</p>" for part in parts[1:])
    html = f"<nav><ul>{menu}</ul></nav><div class='ad'>buy {words(2, 5)}</div><{around}>{body}</{around.split()[0]}><footer>&copy; {words(3, 6)}</footer>"
    return f"<html><head><title>x</title></head><body>{html}</body></html>", "\n".join(parts)


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(11)
    rows = [(k, f"http://a.example/{k}", made_up_page(rng)[0], "x", "y") for k in range(90)]
    return page_text.train(spark.createDataFrame(rows, PAGES))


def test_articles_are_found_without_telling_names(spark, labeller):
    rng = random.Random(12)
    pages = [made_up_page(rng, around) for around in ("article", "div", "div class='entry'", "section id='c7'") for _ in range(25)]
    rows = [(k, None, html, "x", "y") for k, (html, _) in enumerate(pages)]
    found = {row.page_id: row for row in page_text.main_text(spark.createDataFrame(rows, PAGES), labeller).collect()}
    right = [found[k].text == text for k, (_, text) in enumerate(pages)]
    assert all(right[:25])
    assert sum(right[25:]) >= 0.9 * 75
    assert all(row.n_chars == len(row.text) for row in found.values())


def test_odd_pages(spark, labeller):
    long = " ".join(["word"] * 30_000)
    pages = {
        "<article><h1>Head line</h1><![x[ mark><p>some text here<![endif]></p></article>": "Head line\nsome text here",
        "<article><p>some text here</p></article><![x": "some text here",
        "<article><h1>Head line</h1><svg><title>icon</title><path d='1'><p>some text here</p></article>": "Head line\nsome text here",
        "<article><div><select><option>one</div><p>some text here</p></article>": "some text here",
        "<article><svg><svg></svg>hidden</svg><p>some text here</p></article>": "some text here",
        f"<article><p>{long}</p></article>": long,
        "<article>" + "<p>some text here</p>" * 5000 + "</article>": "\n".join(["some text here"] * 5000),
        "<![": "",
        "": "",
        None: "",
    }
    rows = [(k, "u", html, "x", "y") for k, html in enumerate(pages)] + [(0, "u", next(iter(pages)), "x", "y"), (None, None, None, None, None)]
    found = page_text.main_text(spark.createDataFrame(rows, PAGES), labeller).collect()
    assert len(found) == len(rows)
    texts = list(pages.values())
    for row in found:
        assert row.text == ("" if row.page_id is None else texts[row.page_id])


def test_empty_table(spark):
    pages = spark.createDataFrame([], PAGES)
    assert page_text.main_text(pages, page_text.train(pages)).collect() == []


def test_training_fetches_a_bounded_sample(spark):
    page = made_up_page(random.Random(3))[0]
    rows = [(1, "u", page, "x", "y")] * 50 + [(2, "u", page + "x" * 200_000, "x", "y")]
    assert page_text.train(spark.createDataFrame(rows, PAGES), max_pages=5).text([page_text.blocks(page)])[0]
