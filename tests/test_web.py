"""Page parsing and navigation on small made-up pages."""

from __future__ import annotations

import datetime as dt

from fieldwork.operators import html
from fieldwork.operators.html import html_nodes, page_texts
from fieldwork.plans import web

# made-up profile pages for the test: a complete one, one with an unclosed
# list and a bare table row, one cut off mid-document, and one that is empty
PAGES = [
    (
        1,
        "https://dept.univ.edu/people/a/",
        "<html><head><title>A</title></head><body><h1> Ann  Lee </h1>"
        "<table class='infobox main'><tr><th>Office</th><td>12 Hall</td></tr>"
        "<tr><th>Fax</th><td> </td></tr></table>"
        "<h2>Research Interests</h2><ul><li>Methods</li><li> Politics </li></ul>"
        "<h3>Areas of Interest</h3><p>first <b>block</b></p>"
        "<a href='/people/?page=2'>next</a><a href='mailto:x@y'>m</a><a href='#top'>t</a>"
        "<script>var s = '</p>';</script></body></html>",
    ),
    (
        2,
        "https://dept.univ.edu/people/b",
        "<h1>Bo</h1><h2>Research Interests</h2><ul><li>Methods<li>Theory</ul>"
        "<table class=infobox><tr><td>Phone<td>555</table><p>x &amp; y",
    ),
    (3, "https://dept.univ.edu/people/c", "<html><body><h2>Research Interests</h2><ul><li>Theo"),
    (4, "https://dept.univ.edu/people/d", ""),
]


def _pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, url string, html string")


def test_node_table_repairs_structure(spark):
    nodes = html_nodes(_pages(spark)).collect()
    page2 = [r for r in nodes if r["page_id"] == 2]
    tags = [r["tag"] for r in page2]
    assert tags[:3] == ["html", "head", "body"]
    assert "tbody" in tags  # bare table rows get a tbody as in browsers
    lis = [r for r in page2 if r["tag"] == "li"]
    assert [r["own_text"] for r in lis] == ["Methods", "Theory"]
    ul = next(r for r in page2 if r["tag"] == "ul")
    assert all(r["parent_no"] == ul["node_no"] for r in lis)
    assert [r for r in nodes if r["page_id"] == 4][0]["tag"] == "html"


def test_sections_tables_and_text(spark):
    nodes = html_nodes(_pages(spark)).cache()
    items = {(r["page_id"], r["position"]): r["item"] for r in web.list_items(nodes, ["Research Interests"]).collect()}
    assert items == {(1, 1): "Methods", (1, 2): "Politics", (2, 1): "Methods", (2, 2): "Theory", (3, 1): "Theo"}
    block = web.section_next_block(nodes, "Areas of Interest").collect()
    assert [(r["page_id"], r["block_text"]) for r in block] == [(1, "first block")]
    table = {(r["page_id"], r["row_no"]): (r["key"], r["value"]) for r in web.html_table(nodes).collect()}
    assert table == {(1, 1): ("Office", "12 Hall"), (2, 1): ("Phone", "555")}
    texts = {r["page_id"]: r["body_text"] for r in page_texts(_pages(spark)).collect()}
    assert texts[2].endswith("x & y")
    assert "var s = '</p>';" in texts[1]


def test_links_and_urls(spark):
    nodes = html_nodes(_pages(spark))
    links = {(r["page_id"], r["link"]) for r in web.page_links(nodes).collect()}
    assert links == {(1, "https://dept.univ.edu/people?page=2")}
    df = spark.createDataFrame(
        [("HTTPS://Dept.Univ.EDU:443/People/?ref=dir&x=1#f",), ("http://h.org",), ("http://h.org/a/?utm_source=z",)],
        "url string",
    )
    got = [r[0] for r in df.select(web.normalize_url("url")).collect()]
    assert got == ["https://dept.univ.edu/People?x=1", "http://h.org/", "http://h.org/a"]


def test_profiles_and_what_is_read_from_them(spark):
    # made-up saved pages: two versions of one profile, another person, a page without a profile, a failed fetch
    page = "<body><h1>{}</h1><p>{}</p><h2>Research Interests</h2><ul>{}</ul></body>"
    day = [dt.datetime(2024, 5, d) for d in range(1, 6)]
    rows = [
        (1, "https://gov.univ.edu/people/ann/", 200, day[0], page.format("Ann Lee", "Professor", "<li>Old topic</li>")),
        (2, "https://gov.univ.edu/people/ann", 200, day[1], page.format(" Ann  Lee ", "x", "<li> Voting </li><li>H<sub>2</sub>O</li>")),
        (3, "https://soc.univ.edu/people/bo", 200, day[2], page.format("Bo", "y", "<li>voting</li>")),
        (4, "https://soc.univ.edu/people/cy", 200, day[3], "<p>nothing here"),
        (5, "https://soc.univ.edu/people/di", 404, day[4], None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, http_status int, fetched_at timestamp, html string")
    profiles = web.profile_rows(pages)
    got = {r["page_id"]: (r["name"], r["department"], r["scraped_interests"], r["n_interest_items"]) for r in profiles.collect()}
    assert got == {
        1: ("Ann Lee", "gov", "old topic", 1),
        2: ("Ann Lee", "gov", "voting; h2o", 2),
        3: ("Bo", "soc", "voting", 1),
        4: (None, "soc", "", 0),
    }
    items = {(r["page_id"], r["position"], r["item"]) for r in web.split_items(profiles).collect()}
    assert items == {(1, 1, "old topic"), (2, 1, "voting"), (2, 2, "h2o"), (3, 1, "voting")}
    assert [tuple(r) for r in web.interest_counts(pages).orderBy("rank").collect()] == [("voting", 2, 1), ("h2o", 1, 2)]
    people = {tuple(r) for r in web.person_items(pages, everyone=True).collect()}
    assert ("https://soc.univ.edu/people/cy", None) in people and len(people) == 4
    health = {r["department"]: r for r in web.scrape_health(pages).collect()}
    assert (health["soc"]["n_pages"], health["soc"]["n_ok"], health["soc"]["n_failed"]) == (3, 2, 1)
    assert health["soc"]["share_no_interests"] == 0.5 and health["gov"]["share_no_interests"] == 0.0
    assert health["soc"]["last_fetched_at"] == day[4]


def test_odd_declarations_and_page_numbers_pass_through(spark):
    """Made-up pages: a marked section that no browser knows, and listing pages that can't exist."""
    numbers = ["3", "1", "0", "99999999999", "99999999999999999999999999"]
    links = "".join(f'<a href="/people/?page={n}">{n}</a>' for n in numbers)
    pages = spark.createDataFrame(
        [(1, "https://a.org/", f"<p>one<![foo[ x ]]>two</p>{links}<![CDATA[y]]>"), (2, "https://b.org/", "<![if !IE]><b>x</b><![endif]><![open")],
        "page_id bigint, url string, html string",
    )
    nodes = html.html_nodes(pages).cache()
    assert [r.text for r in nodes.where("tag = 'p'").collect()] == ["onetwo"]
    assert nodes.where("page_id = 2 and tag = 'b'").count() == 1
    got = {(r.host, r.page_no, r.linked) for r in web.page_sequence(nodes).collect()}
    assert got == {("a.org", 1, 1), ("a.org", 2, 0), ("a.org", 3, 1)}
    assert web.listing_links(nodes).where("not plausible").count() == 3
    assert html.unreadable_pages(pages).count() == 0


def test_a_page_that_breaks_the_parser_is_an_empty_document(monkeypatch):
    def broken(self, tag, attrs):
        raise AssertionError("made up for the test")

    monkeypatch.setattr(html._Tree, "handle_starttag", broken)
    tree = html.parse("<p>text")
    assert tree.failed and tree.tags == ["html", "head", "body"]


def test_crawl_frontier(spark):
    import datetime as dt

    from fieldwork.plans.web import crawl_frontier

    def link(*urls):
        return "".join(f'<a href="{url}">x</a>' for url in urls)

    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    home = link("/new", "/New", "https://A.org/down", "#top", "mailto:x@a.org")
    pages = [
        (1, "https://a.org/", day[0], 200, home),
        (2, "https://A.org", day[1], 200, home),  # the same page again
        (3, "https://b.org/x", day[0], 200, link("https://a.org/new", "https://a.org/", "https://a.org/new#part")),
        (4, "https://a.org/down", day[2], 503, None),
        (5, "https://a.org/down", day[1], 404, "<p>gone</p>"),
        (6, "https://c.org/alone", day[3], 200, None),
        (7, "https://d.org/back", day[3], 404, ""),
        (8, "https://d.org/back", day[4], 200, "<p>back</p>"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string")
    assert {tuple(r) for r in crawl_frontier(table).collect()} == {
        ("https://a.org/new", "a.org", 2, 0, None),
        ("https://a.org/New", "a.org", 1, 0, None),
        ("https://a.org/down", "a.org", 1, 2, 503),
        ("https://c.org/alone", "c.org", 0, 1, 200),
    }
