import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import html_text, page_layouts
from cartwheel.llm.dom import parse

PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>if (a < b) document.write("</p>")</script></head><body>
<header class="masthead">The Daily</header><nav><ul><li><a href="/">Home</a><li><a href="/b">World news</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work.</div>
<article><h1>Rivers &amp; lakes</h1><p>The  first&nbsp;paragraph
 tells of <b>rivers</b>, of their length and of the towns beside them.<p>The second one is short.
<div class="advert">Buy our shoes today.</div><ul><li>Rhine<li>Elbe</ul></article>
<section class="comments"><p>I have never read such nonsense about rivers.</p></section>
<aside class="sidebar"><a href="/c">More stories</a></aside><form><button>Search</button></form><footer>&copy; Daily</footer>"""


def test_the_article_without_everything_around_it(spark):
    rows = [(1, "u", PAGE, "t"), (2, None, None, "t"), (3, "u", "", "t"), (4, "u", "<p", "t"), (5, "u", "<article>" + "<p>word</p>" * 5000, "t")]
    found = {row.page_id: row.text for row in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[1].split("\n") == [
        "Rivers & lakes", "The first paragraph tells of rivers, of their length and of the towns beside them.", "The second one is short.", "Rhine", "Elbe",
    ]
    assert found[2] == found[3] == ""
    assert found[5] == "\n".join(["word"] * 5000)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract(none).count() == 0


def test_unseen_layouts(spark):
    trees, right = html_text.train(spark), []
    for seed in range(200):
        nodes, segments = parse(page_layouts.layout(seed))
        features, _ = html_text.node_features([(nodes, segments)])
        chosen = html_text.choose(nodes, trees.log_odds(features).tolist())
        right += [chosen[x.node] == (page_layouts.MAIN_TEXT in x.text) for x in segments]
    assert np.mean(right) > 0.97


@settings(max_examples=200, deadline=None)
@given(st.text("<>/pdivascript \"'=&;!-b", max_size=60))
def test_any_markup_is_parsed(html):
    nodes, segments = parse(html)
    assert all(node.parent < place for place, node in enumerate(nodes))
    assert all(segment.text and segment.node < len(nodes) for segment in segments)


def test_choices_never_contradict():
    nodes, _ = parse("<div><div><p>a</p><p>b</p></div><p>c</p></div>")
    odds = [0, -1, -3, 1, 9, -2]
    assert html_text.choose(nodes, odds) == [True, True, True, True, True, False]
    odds = [0, -9, -3, 1, 9, -2]
    assert html_text.choose(nodes, odds) == [True, False, False, False, False, False]
