"""Main text of small made-up pages, and the host's vote."""

import pytest

from ledgerloom.llm.html import extract_text, page_text

ARTICLE = "<h1>A title &amp; more</h1><p>First  <b>bold<br>text</b> of the story.<p>Second &lt;one&gt;\n&eacute;t&eacute;.</p><ul><li>item</li></ul>"
TEXT = "A title & more\nFirst bold text of the story.\nSecond <one> été.\nitem"
NOISE = (
    "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy this</div><aside>More</aside><!-- <p>old</p> -->"
    "<form><label>Mail</label><input></form><script>var t='</p><article>';</script><div id='cookie-notice'>We use cookies</div>"
)


@pytest.mark.parametrize("page", [
    f"<html><head><title>x</title></head><body><header>Site</header>{NOISE}<article>{ARTICLE}</article><footer>(c)</footer></body></html>",
    f"<html><body>{NOISE}<div class='post-7'>{ARTICLE}<div class='share'>Share</div></div><div class='comments'><p>Nice!</p></div><footer>(c)</footer>",
    f"<body><main><article>{ARTICLE}<section class='comments'><article class='comment'>So true, and a long remark at that.</article></section></article></main>",
    f"<body><div class=sidebar>Links</div><DIV>{ARTICLE}",
    ARTICLE,
])
def test_templates(page):
    assert page_text(page, None) == TEXT


@pytest.mark.parametrize("opening", [
    "<div class='content-sidebar-wrap'><main>",
    "<div class='has-comments'><main>",
    "<div class='site has-sidebar'><article>",
    "<div class='with-related'><form id='aspnetForm'><article>",
    "<form id='aspnetForm'><div class='content'>",
    "<div class='site has-sidebar'><span class='nav-open'><div>",
    "<head><body><div>",
])
def test_wrappers_named_like_furniture_keep_the_article(opening):
    closing = "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opening.split("><")))
    extras = "<div class='sidebar'><article><a href='/b'>Another story</a> in short</article></div><div class='comments'><p>" + "A long remark. " * 20 + "</p></div>"
    assert page_text(f"<body>{NOISE}{opening}{ARTICLE}{closing}{extras}<footer>(c)</footer>", None) == TEXT
    assert page_text(f"<body>{opening}{NOISE}{ARTICLE}{extras}{closing}<footer>(c)</footer>", None) == TEXT


@pytest.mark.parametrize("page", [
    "<article><header class='entry-header'><h1>Title</h1></header><p>Lead.</p>{}</article>",
    "<div class='post'><header class='entry-header'><h1>Title</h1></header><p>Lead.</p><div class='entry-content'>{}</div></div>",
    "<main><h1>Title</h1><p>Lead.</p><p><a href='/'>Start</a></p><article>{}</article></main>",
    "<h1>Title</h1><p>Lead.</p><div class='entry-content'>{}</div>",
    "<main><div class='werbung'>Jetzt kaufen</div><div class='post-title'><h1>Title</h1></div><p>Lead.</p><article>{}<div class='publicidad'>Compre</div></article></main>",
])
def test_headline_and_lead_belong_to_the_article(page):
    story = "<p>" + "The story, told at length. " * 20 + "</p>"
    top = "<header><h1>Site</h1></header><div class='top'><h1>The Daily Site</h1></div>"
    assert page_text(f"<body>{top}{NOISE}{page.format(story)}<footer>(c)</footer></body>", None) == "Title\nLead.\n" + ("The story, told at length. " * 20).strip()


def test_name_of_the_site_is_no_headline():
    assert page_text("<body><div id='all'><div class='top'><h1>Site</h1></div><p>Since 1999</p><div class='content'><p>" + "Told at length. " * 20 + "</p></div></div>", None).startswith("Told")


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow><annotation encoding='application/x-tex'>E=mc^2</annotation></semantics></math>"
    assert page_text(f"<article><p>So {formula} holds.</p><p><math><mtable><mtr><mtd>1</mtd><mtd>0</mtd></mtr></mtable></math></p></article>", None) == "So E=mc2 holds.\n1 0"


def test_host_vote_and_odd_rows(spark):
    page = "<body><div class='story{}'><p>{}</p></div><div class='extra'><p>{}</p></div></body>"
    rows = [(i, "http://h.example/" + str(i), page.format(i, "The story itself, told at length.", "Short.")) for i in range(9)]
    # Alone, this page would choose its longer second part.
    rows += [(20, "https://H.example:80/x", page.format(20, "Brief.", "A much longer text that is not the story of this page at all."))]
    rows += [(30, None, None), (31, "http://h.example", ""), (32, "?", "<p>cut off &am"), (33, "?", "a < b"), (34, None, "<p>" + "word " * 100_000), rows[0]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, path string")
    found = extract_text(frame)
    assert found.columns == [*frame.columns, "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows) and texts[0] == "The story itself, told at length." and texts[20] == "Brief."
    assert [texts[i] for i in (30, 31, 32, 33)] == ["", "", "cut off &am", "a < b"] and len(texts[34]) == 499_999
    assert extract_text(frame.limit(0)).count() == 0
