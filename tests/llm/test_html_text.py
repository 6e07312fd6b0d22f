"""Main text of pages whose parts are known. All pages are made up for the tests."""

import re
from html import unescape

import pytest

from revlens.llm.html_text import _text, element_labels, extract_text, features, main_texts, parse, train_element_model, training_pages

# Made-up pages in layouts that the training pages do not have, each with the blocks of its article.
LAYOUTS = {
 "plain divs": (
  "<html><body><div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Sport</a></div><div><div><h1>River levels fall</h1>"
  "<div>The river fell by two metres this week, the water board said.</div><div>Boats can pass the lock again from Monday, and the "
  "ferry runs as before.</div></div></div><div>&copy; 2024 Water board</div></body></html>",
  ["River levels fall", "The river fell by two metres this week, the water board said.",
   "Boats can pass the lock again from Monday, and the ferry runs as before."]),
 "hashed class names": (
  "<body><div class='x7Gf'><ul class='b1'><li><a href=/>Start</a></li><li><a href=/w>Weather</a></li><li><a href=/t>Traffic</a></li></ul></div>"
  "<div class='q9z'><div class='k2'><h1>New bridge opens</h1><p>The new bridge over the canal opened on Friday.</p><p>It took four years to "
  "build, two more than planned, and carries trams, bicycles and people on foot.</p><p>Cars still have to use the <a href=/old>old bridge</a>, "
  "a mile to the north.</p></div></div><div class='p0'><a href=/i>Imprint</a> | <a href=/p>Privacy</a> | <a href=/j>Jobs</a></div></body>",
  ["New bridge opens", "The new bridge over the canal opened on Friday.",
   "It took four years to build, two more than planned, and carries trams, bicycles and people on foot.",
   "Cars still have to use the old bridge, a mile to the north."]),
 "comments inside the article": (
  "<body><header><a href=/>Garden notes</a></header><article><h1>Pruning roses</h1><p>Cut back to an outward facing bud in late winter.</p>"
  "<p>Use clean, sharp tools, and burn diseased wood.</p><section id='comments'><h3>2 comments</h3><div class='comment'><b>Ann</b><p>Thank you, "
  "this saved my roses.</p></div><div class='comment'><b>Bo</b><p>When do you prune climbers?</p></div></section></article></body>",
  ["Pruning roses", "Cut back to an outward facing bud in late winter.", "Use clean, sharp tools, and burn diseased wood."]),
 "table, list and figure": (
  "<body><nav><a href=/>Home</a><a href=/r>Recipes</a></nav><main><h1>Flat bread</h1><p>This bread needs no oven, only a hot pan.</p>"
  "<table><tr><th>Flour</th><td>300 g</td></tr><tr><th>Water</th><td>180 ml</td></tr></table><ol><li>Knead for ten minutes.</li><li>Rest, roll "
  "out and bake.</li></ol><figure><img src=b.jpg><figcaption>The bread is done when it has dark spots.</figcaption></figure></main>"
  "<footer>&copy; The kitchen</footer></body>",
  ["Flat bread", "This bread needs no oven, only a hot pan.", "Flour", "300 g", "Water", "180 ml", "Knead for ten minutes.",
   "Rest, roll out and bake.", "The bread is done when it has dark spots."]),
 "no container": (
  "<body><h1>Notes on tides</h1><p>Tides follow the moon, with a delay that differs from coast to coast.</p><p>Spring tides come after new "
  "and full moon.</p><p>Neap tides come in between, and are the weakest.</p><form action=/s><input name=q><button>Search</button></form></body>",
  ["Notes on tides", "Tides follow the moon, with a delay that differs from coast to coast.", "Spring tides come after new and full moon.",
   "Neap tides come in between, and are the weakest."]),
 "layout table": (
  "<body><table><tr><td><a href=/1>One</a><br><a href=/2>Two</a><br><a href=/3>Three</a></td><td><p>The club meets every second Tuesday in "
  "the old school, at seven.</p><p>Guests are welcome, and tea is served from half past six.</p><p>Please bring your own chess clock, if you "
  "have one.</p></td></tr></table></body>",
  ["The club meets every second Tuesday in the old school, at seven.", "Guests are welcome, and tea is served from half past six.",
   "Please bring your own chess clock, if you have one."]),
}


def test_held_out_layouts():
    model = train_element_model()
    right = 0
    for html in training_pages(200, seed=99):
        page = parse(html)
        right += main_texts([re.sub(" data-keep=0", "", html)], model)[0] == _text(page, element_labels(page) > 0)
    assert right >= 190


def test_names_beside_long_attributes():
    settings = """ data-config='{"id=main": "<b>", "size": [%s]}'""" % ("300, " * 200)
    for html in training_pages(20, seed=3):
        longer = re.sub(r"<(div|section|article|aside|ul)\b", lambda m: m[0] + settings, html)
        assert len(longer) > len(html) + 1000
        assert (features(parse(longer)) == features(parse(html))).all()


def test_given_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        article = r.html.split("<article>")[1].split("</article>")[0]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br>", " ", re.sub("</?b>", "", article)))
        assert texts[r.page_id] == "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<script>x"), (5, "<article><h1>Title.</h1><p>One &amp; two, three. Four.<p>Five&lt; six seven.</article></b></p>"), (5, "<p>" * 3000 + "x"), (None, "<p>Hi.</p>")]
    got = extract_text(spark.createDataFrame(rows, "page_id int, html string"))
    assert sorted(r.text for r in got.collect())[:3] == ["", "", ""] and "Title.\nOne & two, three. Four.\nFive< six seven." in {r.text for r in got.collect()}
    assert extract_text(got.select("page_id", got.text.alias("html")).limit(0)).count() == 0


@pytest.mark.parametrize("name", sorted(LAYOUTS))
def test_layouts_without_telling_names(name):
    html, blocks = LAYOUTS[name]
    assert main_texts([html], train_element_model())[0].split("\n") == blocks
