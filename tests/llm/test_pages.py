"""HTML text, URL filter, WARC bundles and nearest neighbours."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from basketlens.llm.html_text import extract_text, visible_text
from basketlens.llm.neighbours import approximate_products, nearest_neighbours
from basketlens.llm.urls import filter_urls, judge_templates
from basketlens.llm.warc import BundleReader, parse_records, read_bundles, write_bundles


def test_layout_of_a_page():
    page = """<html><head><title>T</title><style>a{}</style></head><body><h1>Head &amp; x</h1><p>one<p>two <b>bold</b><br>three
    <ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x<li>y</ol><table><tr><th>Name<th>N<tr><td>long name<td>1</table>
    <div style="display:none">no<p>no</div><div hidden>no</div><pre>  a\n   b</pre><!-- no --><script>"</p>no"</script>tail"""
    expected = "Head & x\n\none\n\ntwo bold\nthree\n\n- a\n- b\n\n  - c\n\n3. x\n4. y\n\nName       N\nlong name  1\n\n  a\n   b\n\ntail"
    assert visible_text(page) == expected


def test_attributes_hide_only_what_they_say():
    pages = {
        '<a href="x"">one</a> two <p title="y">three': "one two\n\nthree",
        """<p title='5"'>one<p title="y">two""": "one\n\ntwo",
        '<p title="a hidden gem">one<p title="display: none" data-type=hidden>two': "one\n\ntwo",
        "<p title='x' hidden>no<p style='color:red; DISPLAY : none'>no<p class=a/b>yes": "yes",
        '<a href="x>one</a> two': "one two",
    }
    assert {page: visible_text(page) for page in pages} == pages


def test_head_and_drawings_end_where_they_must():
    pages = {
        "<head><title>T</title><p>text": "text",
        "<html><head>\n<meta charset=x><noscript><img src=x></noscript><style>a{}</style>\ntext <b>bold</b>": "text bold",
        "<head><title>T</title></head><body>text": "text",
        '<p>one <svg width="1"/>two <svg><title/><path d=""/></svg>three': "one two three",
    }
    assert {page: visible_text(page) for page in pages} == pages


def test_hidden_text_stays_hidden():
    pages = {
        "<div>" * 400 + "<p hidden>secret</p>shown": "shown",
        "<p>a <template><div>hidden</div></template>b": "a b",
        "<p>a <template><p>hidden</p></p>hidden</template>b": "a b",
        "<p>a <video><p>hidden</video>b<select><option><div>hidden</div></select>": "a b",
        "<head><noscript><body>text": "text",
        "<ul><li>one <select><option>hidden</select><li>two</ul>": "- one\n- two",
    }
    assert {page: visible_text(page) for page in pages} == pages


def test_comments_end_as_browsers_end_them():
    pages = {"a<!-->b": "ab", "a<!--->b": "ab", "a<!-- x --!>b": "ab", "a<!---->b": "ab", "a<!-- > -- -->b": "ab", "a<!-- open": "a"}
    assert {page: visible_text(page) for page in pages} == pages


def test_cells_over_several_columns_and_rows():
    table = """<table><tr><th colspan=2>both<th>last<tr><td rowspan=2>tall<td>b<td>c<tr><td>longer<td>d
    <tbody><tr><td rowspan=0>e<td>f<td>g<tr><td>h<td>i</table>"""
    assert visible_text(table).split("\n") == ["both          last", "tall  b       c", "      longer  d", "e     f       g", "      h       i"]


def test_deep_and_wide_layouts_keep_their_text():
    deep = 3000
    lists = visible_text("".join(f"<ul><li>x{k}" for k in range(deep)))
    tables = visible_text("".join(f"<table><tr><td>x{k}<td>y" for k in range(deep)))
    assert lists.replace("-", " ").split() == [f"x{k}" for k in range(deep)]
    assert {f"x{k}" for k in range(deep)} <= set(tables.split())
    wide = visible_text("<table><tr>" + "<td>word" * 3000 + "<td>end" + "<tr><td colspan=1000>a<td colspan=1000>b<td>c" * 3000 + "</table>")
    assert len(wide) < 2_000_000 and wide.count("word") == 3000 and wide.count("c") == 3000


def test_odd_pages_have_a_text(spark):
    deep = "<div>" * 5000 + "x" + "</div>" * 5000
    pages = [(1, None), (1, ""), (2, "<"), (3, deep), (4, '<a title="x>y">z'), (5, "</p></table><td>q")]
    found = extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert [r.text for r in found] == ["", "", "<", "x", "z", "q"]


def test_rules_and_templates(spark):
    urls = [None, "nothing", "https://A.org/x?y", "http://a.example.org/es/1#z", "http://example.org/en/12", "http://b.com/fr/1", "http://b.com/de/2", "http://notorg/x"]
    urls += [f"http://b.com/spam/{k}" for k in range(40)] + [f"http://b.com/fine/{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    label = F.when(F.col("page_id") % 4 == 0, F.col("url").contains("spam"))
    found = {r.page_id: r for r in filter_urls(pages, blocked=label).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(2, 7)] == [
        ("a.org", "/x", "org/", "allow"), ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.com", "/fr/1", "com/fr/", "allow"), ("b.com", "/de/2", "com/de/", "block"),
    ]
    assert (found[0].host, found[0].path, found[1].host, found[7].rule) == ("", "", "", None)
    assert {found[k].verdict for k in range(8, 48)} == {"block"} and {found[k].verdict for k in range(48, 88)} == {"allow"}


def test_templates_without_labels_follow_their_branch(spark):
    rows = [("h", "/ads/y/*", True)] * 40 + [("h", "/ads/x/*", None), ("h", "/new/*", None), ("h", "", None)] + [("h", "/fine/*", False)] * 400
    judged = judge_templates(spark.createDataFrame(rows, "host string, template string, blocked boolean")).collect()
    assert {r.template: r.template_verdict for r in judged} == {"/ads/y/*": "block", "/ads/x/*": "block", "/new/*": "allow", "": "allow", "/fine/*": "allow"}


def test_hosts_without_labels_follow_the_same_template_elsewhere(spark):
    rows = [("a.com", "/casino/*", True)] * 60 + [("b.com", "/casino/*", True)] * 40 + [("a.com", "/news/*", False)] * 80
    rows += [("new.net", template, None) for template in ("/casino/*", "/news/*", "/other/*")]
    judged = judge_templates(spark.createDataFrame(rows, "host string, template string, blocked boolean")).where("host = 'new.net'").collect()
    share = 100 / 180
    expected = {"/casino/*": (100 + 5 * share) / 105, "/news/*": 5 * share / 85, "/other/*": share}
    assert {r.template: round(r.blocked_share, 9) for r in judged} == {template: round(value, 9) for template, value in expected.items()}
    assert {r.template for r in judged if r.template_verdict == "block"} == {"/casino/*"}


def test_archives_return_every_page(spark, tmp_path):
    long = "é" * 600
    pages = [(1, long), (5, long), (3, long), (5, long), (7, "short"), (8, "short"), (None, None)]
    frame = spark.createDataFrame([(i, "http://x/ y", h) for i, h in pages], "page_id long, url string, html string")
    index = write_bundles(frame, f"file://{tmp_path}")
    rows = read_bundles(index).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in rows)
    assert kinds == [(0, "response", 0, 0), (1, "revisit", 5, 1200), (3, "revisit", 5, 1200), (5, "response", 0, 1200), (5, "revisit", 5, 1200), (7, "response", 0, 5), (8, "response", 0, 5)]
    assert {r.payload_digest for r in rows if r.payload_bytes == 1200} == {hashlib.sha1(long.encode()).hexdigest()}
    place = index.where("page_id = 7").first()
    record = BundleReader(place.bundle).frame(place.frame)[place.offset : place.offset + place.length]
    assert next(parse_records(record))[1].endswith(b"short")


def test_neighbours_equal_full_search(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, [1.0] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    exact = vectors.astype(float)
    for q in range(0, 600, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == [(k, scores[k]) for k in best]


def test_error_bounds_hold():
    draw = np.random.default_rng(10)
    a, b = draw.normal(size=(40, 1500)), draw.normal(size=(50, 1500)) * 1000
    products, bounds = approximate_products(a, b)
    assert (np.abs(products - a @ b.T) <= bounds).all()
