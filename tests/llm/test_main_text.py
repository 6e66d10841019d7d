from tidemark.llm.main_text import extract_main_text, main_text

LONG = "A paragraph with enough words in it to look like the text of an article, and then some more."
# A made-up page with the usual surroundings.
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu item that is fairly long</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everybody who visits.</div>
<div class="content"><h1>Fish &amp; chips</h1><p>{LONG}<p>Short&nbsp;<b>bold</b>
  text.<br>More</p><script>track()</script><ul><li>One</li><li>Two</li></ul><p>{LONG}</p>
<form><label>Subscribe to hear from us</label><button>Go</button></form></div>
<aside>{LONG}</aside><div id="comments"><p>{LONG}</p></div><footer>&copy; 2020 {LONG}</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == ["Fish & chips", LONG, "Short bold text. More", "One", "Two", LONG]


def test_odd_pages(spark):
    rows = [(1, "u", PAGE), (2, "u", ""), (3, None, None), (None, "u", "just text &lt;b&gt; <p>"), (5, "u", "<div><p>" * 300 + "deep"), (6, "u", "<script>x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert texts[2] == texts[3] == texts[6] == "" and texts[None] == "just text <b>" and texts[5] == "deep"
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_containers_named_like_surroundings_keep_the_article():
    article = f'<article><header class="entry-header"><h1>Title</h1></header><p>{LONG}</p><p>{LONG}</p></article>'
    want = ["Title", LONG, LONG]
    assert main_text(f'<body><div class="has-sidebar">{article}</div><div class="sidebar">{LONG}</div></body>').split("\n") == want
    assert main_text(f"<html><head><title>Title</title><body>{article}</body></html>").split("\n") == want
    assert main_text(f"<title>Title</title><meta charset=utf-8>{article}").split("\n") == want
    menu = '<nav><a href="/">Home</a></nav>'
    assert main_text(f"<body><form>{menu}{article}<footer>{LONG}</footer></form></body>").split("\n") == want
    assert main_text(f"<body><form>{menu}<div><p>{LONG}</p><p>{LONG}</p></div></form></body>").split("\n") == want[1:]
    assert main_text(article.replace("entry-header", "header")).split("\n") == want
    comments = f'<div id="comments">{f"<p>{LONG}</p>" * 9}</div>'
    assert main_text(f"<body>{article}{comments}</body>").split("\n") == want


def test_short_parts_of_an_article_without_article_element():
    menu = "<div>" + '<a href="/x">Another page</a> ' * 9 + "</div>"
    text = f"<div><p>{LONG}</p>" + f"<p>{LONG}</p>" * 8 + "</div>"
    page = f"<body>{menu}<div><div><h2>Title</h2></div>{text}<section><p>A short section.</p></section><div>The end.</div></div></body>"
    assert main_text(page).split("\n") == ["Title", *[LONG] * 9, "A short section.", "The end."]
    cells = f"<table><tr><td>Title</td></tr><tr><td>{text}</td></tr><tr><td>The end.</td></tr></table>"
    assert main_text(f"<body>{menu}{cells}</body>").split("\n") == ["Title", *[LONG] * 9, "The end."]
    apart = f"<title>Title - Site</title><body><div class=header><h1>Title</h1></div>{menu}{text}</body>"
    assert main_text(apart).split("\n") == ["Title", *[LONG] * 9]


def test_surroundings_under_longer_names_and_hidden_ones():
    article = f"<div class='post-body'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>"
    marks = [f'class="{name}"' for name in "user-comments sidebar-right cookie-banner-wrapper footer-bottom site-header__top ad-block".split()]
    for mark in [*marks, "hidden", 'style="color:red; display: none"']:
        other = f"<div {mark}><p>{LONG} Not the article.</p></div>"
        for page in (f"{other}{article}", f"{article}{other}", f"<div class='no-sidebar'>{article}{other}</div>"):
            assert main_text(f"<body>{page}</body>").split("\n") == ["Title", LONG, LONG], page
    for mark in (*marks, "hidden"):
        assert main_text(f"<body><div {mark}>{article}</div></body>").split("\n") == ["Title", LONG, LONG], mark
