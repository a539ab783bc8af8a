import os
from collections import Counter
from random import Random

import numpy as np
import pytest

from lakeferry.llm import html_blocks, html_text, lstm
from lakeferry.llm.practice_pages import PageWriter

WORDS = "The river walked over green stone, and seven small lamps were lit. Nobody saw it happen again".split()


@pytest.fixture(scope="module")
def labeller():
    return html_text.train_labeller(WORDS)


def texts(html):
    return [b.text for b in html_blocks.blocks(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;&amp;&#233;&copy</p>tail", ["a bc d e &é©", "tail"]),
        ("<title>t</title><script>var x='<p>no</p>'</script><style>p{}</style><!-- <p>no --><p>yes", ["yes"]),
        ("<ul><li>one<li>two</ul><table><tr><td>x<td>y<tr><td>z</table>", ["one", "two", "x", "y", "z"]),
        ("<div title='a > b'>in</div></div></p><p>3 < 4 > 2</p>", ["in", "3 < 4 > 2"]),
        ("<!-- open <p>gone", []),
        ("plain text", ["plain text"]),
        (None, []),
    ],
)
def test_blocks(html, expected):
    assert texts(html) == expected


def test_lstm_gradient():
    rng = np.random.default_rng(0)
    weights = lstm.new_weights(5, 3, rng) | {"out": rng.normal(size=6)}
    rows = [rng.normal(size=(n, 5)) for n in (4, 1, 6)]
    labels = [rng.integers(0, 2, len(r)) for r in rows]
    _, gradient = lstm.loss_gradient(rows, labels, weights)
    for name, values in weights.items():
        place = tuple(rng.integers(0, n) for n in values.shape)
        losses = []
        for step in (1e-6, -2e-6):
            values[place] += step
            losses.append(lstm.loss_gradient(rows, labels, weights)[0])
        assert gradient[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)


def test_held_out_pages(labeller):
    writer = PageWriter(WORDS, seed=77)
    pages = [writer.write() for _ in range(300)]
    right = wrong = missed = 0
    for (_, main), text in zip(pages, html_text.main_texts([html for html, _ in pages], labeller)):
        wanted, found = {" ".join(t.split()) for t in main}, set(text.split("\n")) - {""}
        right, wrong, missed = right + len(found & wanted), wrong + len(found - wanted), missed + len(wanted - found)
    assert wrong <= 0.04 * right and missed <= 0.04 * right


# Made-up page frames whose names and order differ from those the labeller learns from.
FRAMES = [
    "<nav class='mega'>{links}</nav><article class='post hentry'>{main}</article><aside class='rail'>{links}</aside><footer>{end}</footer>",
    "<header><div class='brandline'>{end}</div></header><main><div class='td-post-content'>{main}</div></main><footer class='colophon'>{links}</footer>",
    "<div class='topnav menu'>{links}</div><div class='grid'><div class='col-8 prose'>{main}</div><div class='col-4 sidebar'>{links}</div></div>",
    "<nav>{links}</nav><section><article id='a-4711'>{main}</article></section><section class='comments'><div><p>{end}</p></div></section>",
]


def unfamiliar_page(random):
    """A page and the blocks of its article: paragraphs, some of them links, captions, lists and definitions."""
    text = lambda low, high: " ".join(random.choices(WORDS, k=random.randint(low, high)))
    kinds = [
        ("<p class='wp-block'>{}</p>", 1, 12, 60), ("<p>{}</p>", 1, 8, 60), ("<p><a href='/more'>{}</a></p>", 1, 5, 25),
        ("<figure class='wp-caption'><img src='x.png'><figcaption>{}</figcaption></figure>", 1, 3, 15),
        ("<dl><dt>{}</dt><dd>{}</dd><dt>{}</dt><dd>{}</dd></dl>", 4, 2, 14), ("<ul class='ticks'><li>{}</li><li>{}</li></ul>", 2, 3, 14),
    ]
    main, wanted = "", []
    for html, n, low, high in [("<h1 class='headline'>{}</h1>", 1, 3, 9), kinds[0], *random.choices(kinds, k=random.randint(2, 9)), kinds[1]]:
        parts = [text(low, high) for _ in range(n)]
        main, wanted = main + html.format(*parts), wanted + parts
    links = "<ul>" + "".join(f"<li><a href='/{i}'>{text(1, 3)}</a></li>" for i in range(random.randint(3, 8))) + "</ul>"
    return "<html><body>" + random.choice(FRAMES).format(main=main, links=links, end=text(3, 8)) + "</body></html>", wanted


def test_unfamiliar_layouts(labeller):
    random = Random(3)
    pages = [unfamiliar_page(random) for _ in range(400)]
    blocks = lost = extra = 0
    for (_, wanted), text in zip(pages, html_text.main_texts([html for html, _ in pages], labeller)):
        found, wanted = Counter(text.split("\n")), Counter(wanted)
        blocks, lost, extra = blocks + wanted.total(), lost + (wanted - found).total(), extra + (found - wanted).total()
    assert lost <= 0.02 * blocks and extra <= 0.02 * blocks, (blocks, lost, extra)


def test_whole_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r.page_id: r for r in html_text.run_extract_text(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(rows) == len(pages)
    right = 0
    for page in pages:
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        row = rows[page.page_id]
        assert row.url == page.url and row.n_chars == len(row.text)
        right += row.text == "\n".join(texts(article))
    assert right >= 0.97 * len(pages)


def test_odd_rows(spark, labeller, monkeypatch):
    monkeypatch.setattr(html_text, "LONG_PAGE", 50)
    long = "<article>" + "<p>A stone, and a river.</p>" * 3_000 + "</article>"
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", long, "x"), (3, "u", long, "x"), (None, "u", "<div></div>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = html_text.extract_text(pages, labeller).collect()
    assert sorted(((r.page_id or 0), r.n_chars > 0) for r in out) == [(0, False), (1, False), (2, False), (3, True), (3, True)]
    assert html_text.extract_text(pages.limit(0), labeller).count() == 0
    assert html_text.sample_words(pages.limit(0)) == []
