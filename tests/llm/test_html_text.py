import pytest

from promptframe.llm.html_text import main_text, with_main_text

ARTICLE = "<p>It was a long day, and the town, as ever, slept.</p><p>Nobody saw the &amp; sign,\n or &eacute;t&#233;.</p>"
TEXT = "It was a long day, and the town, as ever, slept. Nobody saw the & sign, or été."


@pytest.mark.parametrize("page, text", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{ARTICLE}</article><footer>&copy;</footer>", f"Title {TEXT}"),
    (f"<div class='main-menu'>Home, News, More</div><div>{ARTICLE}</div><div id=comments><p>Nice, nice, nice</p></div>", TEXT),
    (f"<div><div class='ad'><p>Buy, buy, buy</p></div>{ARTICLE}<form>Name, mail, age</form><script>a('</p>')</script></div>", TEXT),
    ("<p><b>One<br>two<p>three</i></div><p>f<i>o</i>ur", "One two three four"),
    ("plain", "plain"), ("", ""), ("<p> &nbsp; </p>", ""), ("<article></article>", ""), ("<p>open", "open"), ("a<nav>b", "a"),
    ("<div>" * 3000 + "deep", "deep"),
    (f"<div>{ARTICLE}</div><ul><li><a href=1>Other, story, one</a></li><li><a href=2>Other, story, two</a></li></ul>", TEXT),
])
def test_main_text(page, text):
    assert main_text(page) == text


LONG = "It was a long day and the town slept as ever while nobody saw the sign on the old wall by the river."


@pytest.mark.parametrize("page, text", [
    (f"<div><p class='ad'>Ad<p>{LONG}</p><p>More</p></div>", f"{LONG} More"),
    (f"<div><ul><li class=share>Share<li>{LONG}</ul><p>More</div>", f"{LONG} More"),
    (f"<table><thead class=header><tr><th>Ad<tbody><tr><td class=ad>Ad<td>{LONG}<tr><td>More</table>", f"{LONG} More"),
    (f"<div><div><span class=ad>Ad</div><p>{LONG}</div>", LONG),
    (f"<head><title>Title</title><p>{LONG}", LONG),
    (f"<div><p>{LONG}<video><p>No video</p></video> More</p><ul><li>One<menu><li>Copy<li>Paste</menu></ul></div>", f"{LONG} More One"),
    (f"<div><p class=ad>Ad <button>Buy</button> now<p>{LONG}</div>", LONG),
])
def test_dropped_elements_end_as_others_do(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    f"<div class='site has-sidebar'><p>{LONG}</div>", f"<main class='content no-sidebar'><p>{LONG}</main>",
    f"<article class='post comments-open'><p>{LONG}</article>", f"<article class='widget'><p>{LONG}</article>",
    f"<div class='sidebar-layout'><div class=widget><p>{LONG}</div></div><div>Short.</div>",
    f"<div class='site has-sidebar'><p>{LONG}</p><div class=sidebar><p>One</div></div>",
    f"<article><div class='text share'><p>{LONG}</div></article>",
    f"<div><p>{LONG}</div><div id=comments>{'<p>Nice, nice, nice' * 9}</div>",
    f"<div class=ad><p>{'Buy, ' * 30}</div><article><p>{LONG}</article>",
])
def test_class_words_never_drop_the_article(page):
    assert main_text(page) == LONG


@pytest.mark.parametrize("page, text", [
    (f"<div>{LONG}<br><br>{LONG}</div><div><p>Short line.</p></div>", f"{LONG} {LONG} Short line."),
    (f"<div><section>{f'<p>{LONG}, {LONG}' * 30}</section><section><p>{LONG}</section></div>", f"{f'{LONG}, {LONG} ' * 30}{LONG}"),
    (f"<div><div><div>{f'<p>{LONG}, {LONG}' * 30}</div></div><div><div>{LONG}</div></div></div>", f"{f'{LONG}, {LONG} ' * 30}{LONG}"),
    (f"<div>{LONG}<div><p>One, two, three, four, five</p></div>{LONG}</div>", f"{LONG} One, two, three, four, five {LONG}"),
])
def test_long_siblings_are_kept(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<nav>Home</nav><article><p>{0}, one</article><article><p>{0}</article><footer>End</footer>",
    "<main><article><p>{0}, one</article><article><p>{0}</article></main>",
    "<div><div><article><p>{0}, one</article></div><div><article><p>{0}</article></div></div>",
])
def test_sibling_articles_are_joined(page):
    assert main_text(page.format(LONG)) == f"{LONG}, one {LONG}"


@pytest.mark.parametrize("page, text", [
    (f"<form><input name=state><nav>Home</nav><div><h1>Title</h1>{ARTICLE}</div><label>Search</label><button>Go</button></form>", f"Title {TEXT}"),
    (f"<form><article><p>{LONG}</article><div class=sidebar><p>Other, things, here</div></form>", LONG),
    (f"<article><p>{LONG}</p><section id=related-work><h2 id=related-work-2>Related work</h2><p>{LONG}</section></article>", f"{LONG} Related work {LONG}"),
    (f"<article><h2 id=menu>Menu</h2><p>{LONG}</p><p class=market-share>{LONG}</p></article>", f"Menu {LONG} {LONG}"),
    (f"<article><p>{LONG}</p><div class=share-buttons><a href=1>Send</a> <a href=2>Post</a></div><div class=related-posts><a href=3>{LONG}</a></div></article>", LONG),
    (f"<header>Site</header><article><header><p>By A. Writer</p><div><h1>Title</h1></div> today</header><p>{LONG}</article>", f"Title {LONG}"),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><section><h2>Comments</h2><p>{LONG}</p><p>{LONG}, {LONG}</p></section>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG}</p><div><h3>12 Comments</h3><ul><li>{LONG}</ul></div></article>", LONG),
    (f"<article><h2>Comments</h2><p>{LONG}</p></article>", f"Comments {LONG}"),
])
def test_names_drop_only_what_looks_like_them(page, text):
    assert main_text(page) == text


def test_long_page_is_read_whole():
    words = [f"word{i}," for i in range(100_000)]
    assert main_text("<main><p>" + " ".join(words) + "</main>") == " ".join(words)


def test_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, f"<article>{ARTICLE}", "old")], "page_id int, html string, text string")
    assert sorted((r.page_id, r.text) for r in with_main_text(pages).collect()) == [(1, ""), (2, TEXT)]
