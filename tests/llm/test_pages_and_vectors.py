"""Pages, archives and embeddings against plain Python, and every job over empty and odd tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from concord.llm import cover_tree, html_wrappers, jobs
from concord.session import run_folder

# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p><article>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li><li>More</li></ul></nav><div class="cookie-notice">Accept?</div>
<main><article class="post"><h1>A &amp; B</h1><p>First <b>bold</b>
 line<br>next&nbsp;one.<p>Second &lt;tag&gt;<!-- <p>hidden</p> --> end.<aside>Side</aside><form><label>Mail</label></form>
<ul><li>One<li>Two</ul><div class="ad">Buy!</div><section id="comments"><article><p>Reader says</p></article></section></article></main>
<footer>&copy; site</footer>"""
TEXT = "A & B\nFirst bold line next one.\nSecond <tag> end.\nOne\nTwo"


def test_text_is_the_article_alone(spark):
    rows = [(i, f"https://Host.example/{i}", PAGE.replace("First", f"First{i}")) for i in range(4)]
    rows += [(9, None, None), (10, "x", ""), (11, "http://plain.example", "only text &lt; here"), (12, "u", "<p" * 3000 + "<!--" * 3000)]
    df = spark.createDataFrame(rows, "id int, url string, html string").withColumnRenamed("id", "wrapper")
    got = {r.wrapper: r.text for r in html_wrappers.extract_text(df, "url", "html").collect()}
    assert all(got[i] == TEXT.replace("First", f"First{i}") for i in range(4))
    assert got[9] == got[10] == "" and got[11] == "only text < here"


def _texts(spark, *pages):
    """The texts of made-up pages of one host."""
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)], "id int, url string, html string")
    return [r.text for r in html_wrappers.extract_text(df, "url", "html").orderBy("id").collect()]


def test_paragraphs_between_adverts_are_kept_without_the_adverts(spark):
    advert, words = '<div class="ad">Buy</div>', ["<p>One</p>", "<p>Two</p>", "<p>Three</p>"]
    assert _texts(spark, "<article><h1>T</h1>" + "".join(advert + w for w in words) + "</article>",
                  "<article><h1>T</h1>" + "".join(w + advert for w in words) + "</article>",
                  "".join(advert + w for w in words)) == ["T\nOne\nTwo\nThree"] * 2 + ["One\nTwo\nThree"]


def test_copies_of_a_page_do_not_make_its_text_a_template(spark):
    def page(heading, text, user=""):
        return f'<div class="nav">Hello {user}</div><h2>{heading}</h2><div><p>{text}</p></div>'

    copies = [page("Title", "Only text", user) for user in "abcd"]
    assert _texts(spark, *copies) == ["Title\nOnly text"] * 4
    assert _texts(spark, *copies, "<h3>Other</h3>", "<h3>Page</h3>") == ["Title\nOnly text"] * 4 + ["Other", "Page"]
    assert _texts(spark, *[page("Our site", text) for text in "abc"]) == ["a", "b", "c"]


def test_wrappers_around_a_page_do_not_hide_its_text(spark):
    comments = '<section class="comments"><article><p>Reader says</p></article></section>'
    article = f"<article><h1>T</h1><p>One</p>{comments}</article>"
    assert _texts(
        spark, f'<div class="sidebar-left">{article}<div class="sidebar">Links</div>{comments}</div>',
        f'<form action="/"><div class="search"><input>Find</div>{article}</form>',
        f'<div class="comments-open"><main>{article}</main></div>',
        '<div class="layout has-sidebar"><h1>T</h1><div><p>One</p></div><div class="sidebar">Links</div></div>',
        '<form id="page"><div class="search">Find</div><h1>T</h1><div><p>One</p></div></form><form>Mail</form>',
        f"<h1>T</h1><div><p>One</p></div><aside><article>Another</article></aside>{comments}") == ["T\nOne"] * 6


def test_names_that_only_hold_a_marking_word_do_not_hide_text(spark):
    assert _texts(
        spark, '<article><p class="share-price">One</p></article>', '<article><div class="social-science"><p>One</p></div></article>',
        '<article><div class="ad-free"><p>One</p></div><div class="share-buttons">Tell</div></article>',
        "<article><header><h1>One</h1><p>By a writer</p></header></article>") == ["One"] * 4
    assert _texts(spark, '<article><p>Stock <span class="share">share</span> price</p><span class="ad">Buy</span></article>') == ["Stock share price"]


def test_wrapper_tells_template_text_from_an_articles_own(spark):
    def page(text, note):
        return f'<article><p>{text}</p><p class="share-note">{note}</p></article>'

    # The same sentence on pages that differ belongs to the template; sentences that differ are text.
    assert _texts(spark, *[page(text, "Tell a friend") for text in "abc"]) == ["a", "b", "c"]
    assert _texts(spark, *[page(text, f"Note {text}") for text in "abc"]) == ["a\nNote a", "b\nNote b", "c\nNote c"]


def test_only_code_without_an_end_hides_the_rest_of_a_page(spark):
    assert _texts(
        spark, '<article><p>One<svg class="icon"/></p><p>Two</p><svg><text>Drawn</text></svg></article>',
        "<article><title-bar>One</title-bar><p>Two</p></article>", "<article><p>One</p><select><p>Two</p></article>",
        "<article><p>One</p><object data='x'><p>Two</p><script>var x = '<p>Three</p>'") == ["One\nTwo"] * 4
    assert len(html_wrappers.blocks("<svg><select>x" * 50_000)) == 50_000


def test_alignment_finds_repeats_options_slots_and_template_text():
    def groups(*names, fixed=None):
        return [html_wrappers.Group(n, r, fixed=fixed) for n, r, _ in html_wrappers.shape(list(names))]

    wrapper = html_wrappers.align(groups("o:h", "o:p", "o:f", fixed="same"), groups("o:h", "o:p", "o:p", "o:x", "o:f", fixed="same"))
    assert [(g.names[0], g.repeated, g.optional) for g in wrapper] == [
        ("o:h", False, False), ("o:p", True, False), ("o:x", False, True), ("o:f", False, False)]
    assert html_wrappers.align(groups("o:h", fixed="a"), groups("o:h", fixed="b"))[0].fixed is None


def _write(spark, folder, **tables):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
               "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
               "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int"}
    for name, schema in schemas.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_archives_give_back_every_capture(spark):
    same = "x\r\n\r\ny" * 300
    pages = [(1, "http://a/b", same), (2, "http://a/c", same), (3, None, None), (4, "u", "\r\n"), (5, "u", "\r\n\r\n"),
             (6, "u\r\nX: y", "é\r\n\r"), (7, "", ""), (8, "u", "short"), (9, "u", "short")]
    got = {r.page_id: r for r in jobs.archived_captures(spark, _write(spark, run_folder(spark, "t"), pages=pages)).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))


def test_close_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 12))
    vectors = np.concatenate([centres, centres[:1] + rng.normal(scale=0.1, size=(80, 12)), 2 * centres[5:8], centres[5:8]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None], [float("inf")] * 12, [1.0] * 3]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "id int, v array<float>")
    units = cover_tree.unit_vectors(vectors)
    near = units @ units.T >= 0.95
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.array([label[row].min() for row in near])
    got = {r.id: r for r in cover_tree.near_duplicates(df, "id", "v", 0.95, block_vectors=40).collect()}
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(odd)))


def test_links_of_a_rare_length_are_counted_once(spark):
    # Three close vectors of each length, over four blocks: some blocks have two of a length, others none.
    rows = [(10 * n + i, [1.0 + i / 100] + [1.0] * n) for n in range(1, 13) for i in range(3)]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    assert {r.n_links for r in cover_tree.near_duplicates(df, "id", "v", 0.99, block_vectors=9).collect()} == {2}


JOBS = [jobs.shard_placement, jobs.page_texts, jobs.benchmark_overlap, jobs.document_quality, jobs.near_duplicate_documents,
        jobs.archived_captures, jobs.document_languages, jobs.personal_data, jobs.token_round_trip, jobs.near_duplicate_embeddings]


def test_jobs_take_empty_and_odd_tables(spark):
    empty = _write(spark, run_folder(spark, "t"))
    odd = _write(spark, run_folder(spark, "t"),
                 documents=[(1, None, None, None, None), (2, "", "en", "s", 0), (3, "some plain words", "en", None, 16),
                            (3, "some plain words", "en", None, 16), (4, "12 %", None, "s", 4), (5, "w " * 200_000, "de", "s", 400_000)],
                 pages=[(1, None, None), (2, "http://a/", "<p>x")], embeddings=[(1, None, None), (2, [1.0], 1)],
                 benchmark=[(None, None)], labels=[(3, 1, 0), (3, 1, 0), (2, None, None)])
    for job in JOBS:
        if job is jobs.token_round_trip and not os.environ.get("TOKENIZER_DIR"):
            continue
        assert job(spark, empty).collect() == [], job.__name__
        table = "pages" if job in (jobs.page_texts, jobs.archived_captures) else (
            "embeddings" if job is jobs.near_duplicate_embeddings else "documents")
        assert len(job(spark, odd).collect()) == spark.read.parquet(f"{odd}/{table}.parquet").count(), job.__name__


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no rank file")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = [(1, "A clean text that stays as it is, nothing more.", "en", "s", 47), (2, "A clean text that stays as it is, nothing more.", "en", "s", 47),
            (3, "Write to someone@mail.example.com about the other matter, please.", "en", "s", 60), (4, "", "en", "s", 0), (5, passage, "en", "s", 60)]
    folder = _write(spark, run_folder(spark, "t"), documents=docs, benchmark=[(1, passage)])
    table = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 as fingerprint", "2 as passages", "3 as lang_pred")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = table.columns
        table = spark.createDataFrame(stage(spark, table, folder).collect(), table.schema)
        assert table.columns == columns
    got = {r.doc_id: r.text for r in table.collect()}
    assert got == {1: docs[0][1], 3: "Write to [email] about the other matter, please."}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 3}
