"""Main text of small pages made up for the test."""

from pyspark.sql import functions as F

from streamlens.llm.html_text import extract, main_text

STORY = "A long sentence about the harbour, its boats and the people who mend the nets there every morning."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{x:0}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="ad">Buy {STORY}</div>
    <article><h1>Head&amp;line</h1><p><b>First<br><p>{STORY} &copy;&nbsp; x</p><p>To.</p><ul><li>one<li>two</ul>
    <div class="share-buttons">Share</div><form>Mail <input></form></article>
    <section id="comments"><p>{STORY}</p></section><aside>{STORY}</aside><div class="cookie-notice"><p>{STORY}</div>
    <footer>&copy; Site {STORY}</footer></body></html>"""
    assert main_text(page) == f"Head&line\nFirst\n{STORY} © x\nTo.\none\ntwo"


def test_regions_without_an_article_element():
    links = "".join(f'<div><a href="/{i}">go</a> <a href="/x">to</a></div>' for i in range(12))
    page = f"<body><div>{links}</div><div><h2>Title</h2>" + f"<p>{STORY}</p>" * 5 + "<p>End.</p></div></body>"
    assert main_text(page) == "\n".join(["Title", *[STORY] * 5, "End."])


def test_one_long_paragraph_does_not_hide_short_ones():
    blocks = ["word " * 4000] + [f"{STORY} {i}" for i in range(10)] + ["The end."]
    for tag in ("section", "div"):
        page = "<body>" + "".join(f"<{tag}><p>{block}</p></{tag}>" for block in blocks)
        page += f'<{tag}><a href="/1">Next</a> <a href="/2">Previous</a></{tag}></body>'
        assert main_text(page) == "\n".join(block.strip() for block in blocks)
    apart = f"<div><div>{blocks[0]}</div></div><div><div>{STORY}</div></div>"
    assert main_text(apart) == f"{blocks[0].strip()}\n{STORY}"


def test_only_whole_names_mark_a_part():
    page = f'''<article><p>{STORY}</p><div class="related-work">Earlier work.</div><p class="promotion">A promotion.</p>
    <p class="x sponsored">Buy.</p><div id="cookie_notice">Cookies.</div><ul class="share-buttons"><li>Share</ul></article>'''
    assert main_text(page) == f"{STORY}\nEarlier work.\nA promotion."


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>unclosed", "<article></article>", "<head><title>x</title><p>late",
        "a &lt;b&gt; &#233; & c &", "<script>x",
             "<p>" * 3000 + "deep", "<article><p>" + "word " * 100_000 + "</article>"]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    found = [r[0] for r in table.orderBy("page_id").select(extract(F.col("html"))).collect()]
    assert found == ["", "", "", "plain text", "unclosed", "", "late", "a <b> é & c &", "", "deep",
        ("word " * 100_000).strip()]
