from bidlens.llm.html_text import extract_text, main_text


def test_article_without_the_rest_of_the_page():
    # A page made up for this test: unclosed tags, an advert inside the article.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
    <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>First   part<br>of it.<br><p>Second <a href=y>linked</a> part.</p>
    <div class="ad">Buy</div><p>Third.</p><section id="comments"><p>First!</p></section></article><footer>&copy; Me</footer>"""
    assert main_text(page) == "Head & line\n\nFirst part of it.\n\nSecond linked part.\n\nThird."


def test_dense_section_without_an_article_element():
    long = "Some words of the story that go on for a while. " * 5
    page = f"<body><div><a href=a>One</a> <a href=b>Two</a></div><div><p>{long}</p><p>{long}</p></div><div role=contentinfo>Me</div>"
    assert main_text(page) == "\n\n".join([long.strip()] * 2)


def test_names_of_the_layout_do_not_hide_the_article():
    # Pages made up for this test.
    story = "Some words of the story that go on for a while. " * 5
    side = "<div class=sidebar><p>Other things</p></div>"
    replies = f"<div id=comments><div class=comment><p>{'I do not think so. ' * 60}</p></div></div>"
    for page in (
        f"<body><div class='content with-sidebar'><p>{story}</p><p>{story}</p>{side}</div>{replies}",
        f"<body><div id=page class=fixed-header><article><p>{story}</p><p>{story}</p></article>{side}{replies}</div>",
        f"<body><div id=page class=fixed-header><div class='content with-sidebar'><p>{story}</p><p>{story}</p>{replies}</div>{side}</div>",
    ):
        assert main_text(page) == "\n\n".join([story.strip()] * 2)
    assert main_text("<div class=ad>An advert of some length</div><article><p>Short story</article>") == "Short story"


def test_forms_and_names_inside_an_article():
    # Pages made up for this test.
    story = "Some words of the story that go on for a while. " * 5
    box = "<div><p>Get our letter every morning, free of charge.</p></div>"
    whole = "\n\n".join([story.strip()] * 2)
    for page in (
        f"<form id=aspnet><nav>Menu</nav><label>Find</label><input><div><p>{story}</p><p>{story}</p></div></form>",
        f"<form><article><p>{story}</p><p>{story}</p></article><form><p>Your name</p></form></form>",
        f"<article><p class='side note'>{story}</p><p class=share-price>{story}</p><div class=share-buttons>Send</div></article>",
        f"<main><article><p>{story}</p><p>{story}</p></article>{box}</main>",
        f"<main><article><p>{story}</p><div class=gdpr>We keep data</div><p>{story}</p></article></main>",
        f"<main><div><article><p>{story}</p></article>{box}</div><article><p>{story}</p></article></main>",
    ):
        assert main_text(page) == whole, page[:60]
    assert main_text(f"<main><h1>Title</h1><article><p>{story}</p></article>{box}</main>") == f"Title\n\n{story.strip()}"
    assert main_text(f"<article><div class=entry-header><h1>Title</h1></div><p>{story}</p></article>") == f"Title\n\n{story.strip()}"
    assert main_text(f"<div><p>{story}</p></div><form><p>Your name</p><input></form>") == story.strip()
    assert main_text("<form><label>Name</label><input></form>") == ""


def test_head_without_an_end_tag():
    for start in ("<body><p>", "<p>", ""):
        assert main_text(f"<html><head><title>T</title><meta charset=utf-8>{start}Plain words") == "Plain words"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x</nav>"), (4, "u", "plain words"), (5, "u", "<div>" * 3000 + "deep")]
    got = {x.page_id: (x.text, x.n_chars) for x in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("plain words", 11), 5: ("deep", 4)}
