"""Main texts of pages, toxicity and source mixing."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eraflow.llm.main_text import main_text, main_texts
from eraflow.llm.mixing import mixed_documents, taken_words, word_count
from eraflow.llm.toxicity import Scorer, toxicity_scores, train, train_on, without_toxic
from tests.llm.conftest import ODD_TEXTS

# pages invented for the test
STORY = "<h1>A &amp; B</h1><p>First   paragraph\n of the story, long enough to count.<p>Short.<p>Last &lt;one&gt;.<br>"
LINES = "A & B\nFirst paragraph of the story, long enough to count.\nShort.\nLast <one>."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article>{STORY}</article><footer>Imprint</footer>",
        f"<header>Site</header><main>{STORY}<div class='comments'><p>A long comment by a reader of it.</div></main>",
        f"<div class='cookie-notice'>We use cookies</div><article>{STORY}<aside>More</aside><form>Mail<input></form></article>",
        f"<script>var a='<p>no</p>'</script><style>p{{}}</style><div id=sidebar>Links</div><div>{STORY}</div>",
    ],
)
def test_only_the_article_is_kept(page):
    assert main_text(page) == LINES


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='page has-sidebar'><article>{STORY}</article><div class='sidebar'>Links</div></div>",
        f"<body><div id='nav-open'><div class='with-comments'><main>{STORY}</main><div id='comments'>Nice</div></div></div>",
        f"<div class='sidebar'><article>{STORY}</article></div><div>Imprint of the publisher, a line as long as the whole story, or longer.</div>",
        f"<div class='has-sidebar'><article>{STORY}</article></div><div class='related'><article>{'Another story. ' * 20}</article></div>",
        f"<div class='with-comments'><div>{STORY}</div><div class='comments'><p>Nice</div></div>",
    ],
)
def test_a_mark_around_the_article_does_not_hide_it(page):
    assert main_text(page) == LINES


def test_marks_beside_the_article_hide_longer_texts():
    thread = "<div class='comment'><p>A long comment by a reader of it, and one more line.</div>" * 9
    teaser = f"<div class='related-stories'><article>{'Another story. ' * 20}</article></div>"
    for comments in (f"<div id='comments'>{thread}</div>", f"<div class='comment-list'>{thread}</div>"):
        assert main_text(f"<div>{STORY}</div>{comments}") == LINES
        assert main_text(f"<article class='category-social'>{STORY}{comments}</article>{teaser}") == LINES


def test_short_blocks_at_both_ends_of_a_section_are_kept():
    paragraphs = ["word " * 79 + "word."] * 8
    items = [f"item {i} of a short list" for i in range(5)]
    blocks = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = f"<div>Site</div><h1>Title</h1><div><p>By A. B.</p><p>Today</p>{blocks}<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul></div><div>Imprint</div>"
    assert main_text(page).split("\n") == ["Title", "By A. B.", "Today", *paragraphs, *items]


def test_pages_without_text_and_broken_markup(spark):
    assert [main_text(p) for p in (None, "", "<p> </p>", "</div>", "plain &eacute;", "<b><i>open")] == ["", "", "", "", "plain é", "open"]
    assert main_text("<div>" * 3000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", "<p>é</p>", "x")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in main_texts(pages).collect()) == [(1, "u", "", 0), (1, "u", "é", 1)]
    assert main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>T</h1><section id='social-media-impact'><p>Long text about the impact of networks.</section>"
        "<h2 id='related-work'>Related work</h2><p>More text about earlier studies.</article>",
        "<div class='masthead'>The Daily</div><div class=has-sidebar><div class=lead><h1>T</h1><p>Long text about the impact of networks.</div>"
        "<div><h2>Related work</h2><p>More text about earlier studies.</div></div>",
        "<div class='site-header'>The Daily</div><h1>T</h1><p>Long text about the impact of networks.<h2>Related work</h2>"
        "<p>More text about earlier studies.",
    ],
)
def test_names_and_leads_that_belong_to_the_article(page):
    assert main_text(page) == (
        "T\nLong text about the impact of networks.\nRelated work\nMore text about earlier studies."
    )


def test_a_short_lead_before_the_main_text_is_kept():
    story = "<p>" + "A long paragraph of the story. " * 20
    page = f"<div><a href=a>Home</a></div><div><p>A short lead.</div><div>{story * 4}</div><div><a href=b>Next</a></div>"
    assert main_text(page).splitlines()[0] == "A short lead." and len(main_text(page).splitlines()) == 5


def invented_texts(n, seed):
    """Texts of random syllables; every third has an insult in some form."""
    rng = random.Random(seed)
    insults = ["stupid", "moron", "worthless"]
    texts, toxic = [], []
    for i in range(n):
        words = ["".join(rng.choices(["ta", "ne", "ri", "so", "lum", "ka"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_toxicity_of_texts_not_seen_in_training():
    model = train(*invented_texts(300, 1))
    texts, toxic = invented_texts(200, 2)
    scores = model.probability(Scorer(model.table).highest(texts))
    assert np.mean((scores >= 0.5) == np.array(toxic, bool)) > 0.97
    disguised = ["ta ri stuupid so", "ta mo-ron! ri", "ne w o r t h l e s s ka", "so wortthless ne"]
    assert (model.probability(Scorer(model.table).highest(disguised)) > 0.5).all()


def test_a_common_clean_word_like_an_insult_stays_clean():
    texts, toxic = invented_texts(900, 5)
    texts = [f"{t} studio" if i % 4 == 1 else t for i, t in enumerate(texts)]
    for start in (0, 1, 2):
        model = train(texts[start:600], toxic[start:600])
        found = model.probability(Scorer(model.table).highest(texts[600:])) >= 0.5
        assert np.mean(found == np.array(toxic[600:], bool)) > 0.97


def test_toxicity_over_tables(documents, spark):
    texts, toxic = invented_texts(200, 3)
    docs = documents(texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(999, 1), (3, None)], "doc_id long, toxic int")
    model = train_on(docs, labels)
    rows = {r.doc_id: r for r in toxicity_scores(docs, model).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert all(rows[len(texts) + i].predicted == 0 for i in range(len(ODD_TEXTS)))
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.predicted}
    nobody = train_on(docs, labels.limit(0))
    assert {r.predicted for r in toxicity_scores(docs, nobody).collect()} == {0}


def test_toxicity_keeps_to_the_share_of_all_labels(documents, spark):
    """Labels that no word explains: a text is as likely toxic as any other,
    however many of each kind the sample takes."""
    texts = [t for t, toxic in zip(*invented_texts(1500, 4), strict=True) if not toxic]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(len(texts))], "doc_id long, toxic int")
    for per_label in (80, 2000):
        scores = toxicity_scores(docs, train_on(docs, labels, per_label=per_label))
        mean, flagged = scores.agg(F.avg("score"), F.sum("predicted")).first()
        assert mean == pytest.approx(0.1, abs=0.05) and flagged < 0.02 * len(texts)


def test_mix_meets_its_targets(documents):
    texts = ODD_TEXTS + ["some invented words to mix " * n for n in range(60)]
    docs = documents(texts)
    rows = taken_words(docs, block_words=16).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) < 1 and targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes)
    # sources that are not full share by weight: 5, 2, 1, 5
    free = {s: targets[s] / w for s, w in zip(["s0", "s1", "s2", None], (5, 2, 1, 5), strict=True) if targets[s] < 2 * sizes[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert sorted(taken_words(docs, block_words=16).collect()) == sorted(taken_words(docs, block_words=16).collect())


def test_mixed_documents_hold_the_words_taken(documents):
    texts = ODD_TEXTS + [f"text {n} with invented words " * n for n in range(40)]
    docs = documents(texts)
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.taken for r in taken_words(docs, block_words=16).where("taken > 0").collect()}
    got = mixed.groupBy("doc_id").agg(F.sum(word_count("text")).alias("n"), F.count("*").alias("rows")).collect()
    assert {r.doc_id: r.n for r in got} == want and all(r.rows <= 2 for r in got)
    assert mixed_documents(docs.limit(0)).count() == taken_words(docs.limit(0)).count() == 0
