"""Main text of odd pages made up here."""

import time

from tickerflow.llm.wrapper_induction import extract_main_text, match_trees, nodes, read_page


def main_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_headings_that_articles_share_stay_with_their_text(spark):
    page = ('<body><nav>Menu</nav><article><h1>Title {0}</h1><p>Words of {0}</p><h2>Conclusion</h2><p>End of {0}</p>'
            '<div class="related-work"><p>Others than {0}</p></div><h3>Follow us</h3><p>Sign up here</p></article>'
            '<div class="related"><p>More than {0}</p></div></body>')
    assert main_texts(spark, [page.format(i) for i in range(8)]) == [
        f"Title {i}\nWords of {i}\nConclusion\nEnd of {i}\nOthers than {i}" for i in range(8)]


def test_deep_and_unclosed_pages_end_quickly(spark):
    begun = time.monotonic()
    deep = "<div>" * 20_000
    pages = [deep + "deep", f"{deep}one{'</div>' * 20_000}<p>two", "<a " * 300_000, "text" + "<script " * 100_000, "<!" * 300_000,
             "<a '\"" * 100_000, '<p title="never closed>one</p><p title="x">two</p>', "", None]
    found = main_texts(spark, pages)
    assert found[0] == "deep" and found[1].split("\n")[0] == "one" and found[7:] == ["", ""]
    assert time.monotonic() - begun < 60


def test_trees_match_in_order():
    def layout(page):
        root, _ = read_page(page)
        nodes(root)
        return root

    a = layout("<ul><li>1</ul><table><tr><td>2</table><div><h1>3</h1><p>4</div><section>5</section>")
    b = layout("<div><p>4</p><h1>3</h1></div><ul><li>1</ul><section>5</section><aside>6</aside>")
    matched = [x.key for x, _ in match_trees(a, b)]
    # The list and the part with headings have changed places, so only one of them can match; each counts two nodes.
    assert sorted(matched) in (["", "div", "h1", "section"], ["", "div", "p", "section"], ["", "li", "section", "ul"])
    assert len(match_trees(a, a)) == len(nodes(a)) and all(x is y for x, y in match_trees(a, a))
