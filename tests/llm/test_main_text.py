import numpy as np
import pytest

from shelfwise.llm.html_blocks import split_blocks
from shelfwise.llm.main_text import Labeller, extract_main_text, marked_pages, together, trained_labeller

# Pages made up for the tests.
BLOG = """<!DOCTYPE html><title>Cycling</title><script>var x = "</p><p>no text";</script>
<div id="header"><h1><a href="/">My Blog</a></h1><p>Just another site</p></div><div id="nav"><a href=/>Home</a> <a href=/a>About</a></div>
<div id="content"><div class="post"><h2>Cycling in the   Alps</h2><p>We left early &amp; rode up
the <b>p</b>ass.<p>It rained.<ul><li>Bring a coat</li><li>Bring food</ul>
<div class="ad">Buy this bike today, it is the best.</div><p>The way down was quick.</p></div>
<div id="comments"><h3>2 Comments</h3><ol><li><b>Ann</b><p>Great post, I did the same trip last year and liked it a lot.</p></li></ol>
<form><label>Your comment</label><textarea>x</textarea><button>Send</button></form></div></div>
<div id="sidebar"><h3>Recent posts</h3><ul><li><a href=1>One</a></li></ul></div><div id="footer">Copyright 2024 My Blog.</div>"""
BLOG_TEXT = ["Cycling in the Alps", "We left early & rode up the pass.", "It rained.", "Bring a coat", "Bring food",
             "The way down was quick."]


@pytest.mark.parametrize("html,texts", [
    ("", []), ("a < b &lt; c&nbsp;d &am", ["a < b < c d &am"]), ("a<br>b<hr>c<img src=x>d", ["a b", "cd"]),
    ("<p>a<p>b<!-- <p>x", ["a", "b"]), ("a<script>b</script>c<STYLE>d", ["ac"]), ("<p title='<p>x'>a</p", ["a"]),
    ("<td>a<td>b</table></table>c", ["a", "b", "c"]), ("a&am<i>p;</i>", ["a&amp;"]), ("<p class=\"x>a</p>b", ["a", "b"]),
])
def test_blocks_are_the_texts_between_block_elements(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_a_block_knows_the_elements_around_it():
    inside, after, linked = split_blocks("<div class=ad><p>a</div><p>b</p><p>x <a href=y>cd</a></p>")
    assert inside.elements != after.elements == linked.elements
    assert (inside.linked, linked.linked) == (0, 2)


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(1)
    model = Labeller(rng, inputs=3, units=2)
    model.weights = {name: w.astype(float) + rng.normal(size=w.shape) * 0.3 for name, w in model.weights.items()}
    x, lengths = rng.normal(size=(4, 3, 3)), np.array([4, 1, 3])
    main = rng.integers(0, 2, (4, 3)).astype(float)
    _, slopes = model.gradients(x, lengths, main)
    for name, weights in model.weights.items():
        for at in np.ndindex(weights.shape):
            before, losses = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = before + step
                losses.append(model.gradients(x, lengths, main)[0])
            weights[at] = before
            assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_what_follows_a_page_does_not_change_it():
    model = Labeller(np.random.default_rng(2), inputs=3, units=2)
    model.weights["out"][:] = 1
    pages = [np.random.default_rng(i).normal(size=(n, 3)) for i, n in enumerate((5, 2))]
    alone = [model.chances(*together([page]))[:, 0] for page in pages]
    both = model.chances(*together(pages))
    assert both[:, 0] == pytest.approx(alone[0], abs=1e-6) and both[:2, 1] == pytest.approx(alone[1], abs=1e-6)


def test_held_out_pages(spark):
    pages = list(marked_pages(300, seed=77))
    found = trained_labeller(spark).label([blocks for blocks, _ in pages])
    right = np.concatenate([labels == (main > 0) for labels, (_, main) in zip(found, pages)])
    assert right.mean() > 0.98


def test_main_text_of_pages(spark):
    long = "<nav><a href=x>Home</a></nav><article>" + "<p>One more sentence for a very long page.</p>" * 30_000 + "</article>"
    rows = [(1, BLOG, "own"), (2, None, "own"), (3, "", None), (4, "<nav><a href=x>Home</a></nav>", "own"), (1, BLOG, "own"), (5, long, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    texts = sorted((r.page_id, r.text, r.n_chars) for r in found.select("page_id", "text", "n_chars").collect())
    blog, long_text = "\n\n".join(BLOG_TEXT), "\n\n".join(["One more sentence for a very long page."] * 30_000)
    assert texts == [(i, text, len(text)) for i, text in [(1, blog), (1, blog), (2, ""), (3, ""), (4, ""), (5, long_text)]]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_articles_of_stored_pages_come_out_whole(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    for r in extract_main_text(pages).select("html", "text").collect():
        article = r.html[r.html.index("<article>"):].split("</article>")[0]
        assert r.text == "\n\n".join(block.text for block in split_blocks(article))
