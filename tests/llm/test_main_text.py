"""Main text of pages whose parts are known. All pages are made up."""

from rendezvous.llm import main_text

HEAD = "<!DOCTYPE html><html><head><title>Story {n}</title><style>p{{}}</style><script>var a='<p>no</p>';</script></head><body class='has-sidebar'>"


def marked_up(n):
    return (
        HEAD + "<header class='site'><h2>Paper {n}</h2></header><nav><ul><li><a href='/'>Home {n}</a></ul></nav><!-- <p>no</p> -->"
        "<article><header><h1>Title {n}</h1></header><p>First &amp; last<br>line {n}<p title='a>b'>With <b>bold</b>\n words&nbsp;{n}"
        "<ul><li>one {n}<li>two {n}</ul><form>Your name {n}</form><div class='share-buttons'>Share {n}</div><footer>By {n}</footer></article>"
        "<section id='comments'><article>Nice one {n}</article></section><aside>More {n}</aside><footer>&copy; {n}</footer></body></html>"
    ).format(n=n)


def plain(n):
    """No element says what it is; the first and the last block are the same on all pages."""
    return (HEAD + "<div>Welcome to our paper, read by all.</div><div><div>Title {n}</div><div>Words of story {n}.</div></div><table><tr><td><a href='x'>Next {n}</a></table><div>All rights reserved.</div>").format(n=n)


def test_articles_and_varying_slots(spark):
    pages = [(n, f"https://a.example/{n}", marked_up(n), "x") for n in range(3)] + [(100 + n, f"http://user@B.example:80/{n}?q", plain(n), "x") for n in range(12)]
    odd = {200: None, 201: "", 202: "only words", 203: "<p>cut off <b", 204: "<div>" * 3000 + "deep", 205: "</p></div><li>a<li>b", 206: "1 < 2 &lt; 3 <", 207: "<p a=\"x>y"}
    rows = pages + [(i, None if i % 2 else "no url", html, "x") for i, html in odd.items()]
    table = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in main_text.extract(table).collect()}
    assert len(found) == len(rows)
    for n in range(3):
        assert found[n] == f"Title {n}\n\nFirst & last line {n}\n\nWith bold words {n}\n\none {n}\n\ntwo {n}"
    for n in range(12):
        assert found[100 + n] == f"Title {n}\n\nWords of story {n}."
    assert [found[i] for i in range(200, 207)] == ["", "", "only words", "cut off", "deep", "a\n\nb", "1 < 2 < 3 <"]


def test_copies_of_one_article_are_no_template(spark):
    pages = [(n, "http://c.example/", HEAD.format(n=0) + "<div>The same story again.</div>") for n in range(50)]
    assert {r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()} == {"The same story again."}


def test_alignment_keeps_order_and_finds_the_largest_matching():
    ours = "0 \n1 body\n2 nav\n2 div\n3 p\n2 footer"
    reference = "0 \n1 body\n2 div\n2 div\n3 h1\n3 p\n2 footer"
    assert main_text.align(ours, reference) == {0: 0, 1: 1, 3: 3, 4: 5, 5: 6}


def test_an_empty_table(spark):
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
