"""Operators on texts, compared with plain versions on rows made up here and on the sample documents."""

import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from kgframe.llm import byte_bpe, html_text, licenses, line_dedup, mixing, queries, quality
from kgframe.llm.repeated_spans import remove_repeated, shared_samples
from kgframe.llm.shingle_join import least_difference, possible_pairs, similar_documents, sketch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, key string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, 0, "x", 1, "k") for i, t, s in rows], SCHEMA)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijé"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1, 300)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[150:])
    passage = prose(2, 60)
    return [
        (1, base, "a"), (2, base, "a"), (3, near, "b"), (4, None, "a"), (5, "", None), (6, "one", "b"), (7, "ONE", "b"),
        (8, prose(3, 100) + " " + passage, "b"), (9, passage + " " + prose(4, 100), None), (10, prose(5, 20000), "a"),
        (11, " \n\t ", "a"), (12, "ab" * 500, "a"), (13, "ab" * 400 + "c", "a"), (14, near + " end", "c"), (None, base, "a"),
    ]


def test_repeated_spans_equal_brute_force(spark, odd_rows):
    got = {r.doc_id: r for r in remove_repeated(documents(spark, odd_rows)).collect()}
    assert len(got) == len(odd_rows)
    assert bytes(got[None].kept) == odd_rows[0][1].encode()
    seen = set()
    for i, text, _ in odd_rows[:-1]:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        own = {raw[j : j + 50] for j in range(len(raw) - 49)}
        for j in range(len(raw) - 49):
            if raw[j : j + 50] in seen:
                gone[j : j + 50] = True
        seen |= own
        assert got[i].n_bytes == len(raw)
        assert bytes(got[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes(), i
        assert sum(s.end - s.start for s in got[i].removed) == gone.sum()


def test_only_the_ends_of_a_repeated_passage_are_compared(spark):
    passage = prose(6, 2000)
    rows = [(i, f"{prose(10 + i, 50)} {passage} {prose(20 + i, 50)}") for i in range(4)]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(4, "id")
    told = {r.id: r for r in shared_samples(texts, 50, 2).collect()}
    assert sorted(told) == [0, 1, 2, 3]
    assert all(len(r.different) <= 8 for r in told.values())
    assert not told[0].earlier and not told[0].ranges
    assert all(len(told[i].earlier) > 100 or told[i].ranges for i in (1, 2, 3))


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, _ in rows if i is not None}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if at == high else at for i, at in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, odd_rows, size, percent):
    words = prose(9, 200).split()
    rows = list(odd_rows)
    for n in range(40):  # copies that drift apart: only some pairs are similar enough
        changed = list(words)
        for at in np.random.default_rng(n).integers(0, 200, 1 + n % 5):
            changed[at] = f"edit{n}"
        rows.append((100 + n, " ".join(changed), "d"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows), size=size, percent=percent).collect()}
    assert got.pop(None)[1] is None
    assert got == brute_components(rows, size, percent)


def test_a_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    template, rows = prose(31, 150).split(), []
    for n in range(240):  # made-up copies with up to five words changed; many are too different from most others
        changed = list(template)
        for at in np.random.default_rng(n).integers(0, 150, n % 6):
            changed[at] = f"edit{n % 97}"
        rows.append((n, " ".join(changed), "d"))
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return possible_pairs(pairs, *rest)

    monkeypatch.setattr("kgframe.llm.shingle_join.possible_pairs", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows)).collect()}
    assert got == brute_components(rows, 5, 80)
    assert sum(compared) <= 3 * len(rows), compared


def test_sketches_rule_out_different_sets_only(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 4000).astype(np.uint64)
    sets = {1: hashes[:300], 2: hashes[20:300], 3: hashes[200:500], 4: hashes[:250], 5: hashes[1000:4000], 6: hashes[:0]}
    for a in sets.values():
        for b in sets.values():
            assert least_difference(sketch(a), sketch(b)) <= len(np.setxor1d(a, b))
    known = spark.createDataFrame([(i, len(s), sketch(s)) for i, s in sets.items()], "id long, n long, sketch binary")
    pairs = spark.createDataFrame([(a, b) for a in sets for b in sets if a < b < 6], "a long, b long")
    # Only sets that may be similar go on to be compared whole.
    assert sorted(map(tuple, possible_pairs(pairs, known, 85).collect())) == [(1, 2)]


def test_tokens_equal_the_tokenizer_library(spark, odd_rows):
    ranks = byte_bpe.read_ranks(spark, queries.rank_file())
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["it's 12½ ²\x1c\x85 x \n\n  y", "<|endoftext|>", "中文 text 😀😀", "a" * 5000, " " * 300 + "b", "\r\n\t"]
    rows = odd_rows[:-1] + [(200 + i, t, "a") for i, t in enumerate(odd)]
    encoded = documents(spark, rows).select("doc_id", "text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for r in encoded.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert r.ids == theirs.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_tokens_of_many_long_texts_stay_with_their_text(spark):
    ranks = byte_bpe.read_ranks(spark, queries.rank_file())
    rows = [(i, f"text {i} " * (150_000 if i % 3 else 1), "a") for i in range(7)]
    encoded = documents(spark, rows).coalesce(1).select("text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    assert encoded.where(F.decode(byte_bpe.decode(F.col("ids"), ranks), "UTF-8") == F.col("text")).count() == 7


def test_pipeline_sends_few_texts_to_python_at_once(spark, monkeypatch):
    import corpus_pipeline

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    monkeypatch.setattr(corpus_pipeline.byte_bpe, "encode", lambda text, ranks: batch_bytes(text))
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = corpus_pipeline.encode_texts(spark, docs, "").agg(F.count("tokens"), F.max("tokens")).first()
    spark.conf.unset(corpus_pipeline.BATCH_LIMIT)
    assert sizes[0] == 2000 and sizes[1] < 4_000_000


def test_license_notices(spark):
    rows = [
        (1, "x Under the  MIT-License y; under the\nmit license", "a"), (2, None, "a"), (3, "licensed CC BY-NC 4.0. Apache License, Version 2.0", "a"),
        (4, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC\nOR", "a"), (5, "SPDX-License-Identifier: (MIT", "a"),
        (6, "under the mit licenses", "a"), (7, "é under the mit license", "a"),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert got[1] == (10, 2, 1, 6, "mit", "mit", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (11, 2, 1, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 0.2)
    assert got[4][4:] == ("", "gpl-2,isc,mit", 1.0)
    assert got[5][5:] == ("", 0.0)
    assert got[6][1] == 0
    assert got[7][2] == 1
    assert licenses.evaluate_expression(b"a AND b OR mit")[1] == 1.0
    assert licenses.evaluate_expression(b"AND") is None


def test_license_notices_equal_brute_force():
    rng = np.random.default_rng(11)
    parts = ["under", "the", "MIT", "License", "apache", "license", "version", "2", "cc", "by", "nc", "\u00e9", "x"]
    phrases = {tuple(p.split()): label for p, label in {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}.items()}
    automaton = licenses.phrase_automaton()
    for _ in range(300):
        picked = [p for i in rng.integers(0, 6, 12) for p in (list(phrases)[i] if i < 3 else [parts[rng.integers(0, len(parts))]])]
        text = "".join(word + rng.choice([" ", "-", ", ", "\n"]) for word in picked)
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if words[i : i + len(phrase)] == [w.encode() for w in phrase]]
        places = [i for i, _ in found]
        got = licenses.scan_text(text, automaton)
        assert got[:5] == (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))


@pytest.mark.parametrize("end", ["\n", " "])
def test_license_tags_take_time_in_proportion_to_the_text(end):
    text = f"SPDX-License-Identifier: MIT OR{end}under the mit license{end}" * 70_000  # 4 MB
    start = time.monotonic()
    found = licenses.scan_text(text, licenses.phrase_automaton())
    assert time.monotonic() - start < 20
    assert found[:4] == (9 * 70_000, 70_000, 5, 9 * 70_000 - 4)


def test_frequent_lines(spark):
    rows = [(i, f"Menu\nstory {i}\n\nlast", "site") for i in range(20)] + [(50, "Menu\nx", "other"), (51, None, "site"), (52, "Menu", None), (53, "", "site")]
    rows += [(60 + i, "copied story", "site") for i in range(30)]
    got = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in line_dedup.mark_frequent_lines(documents(spark, rows), ratio=0.5).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("story 3\n", 4, 2)
    assert got[50] == ("Menu\nx", 2, 0)
    assert got[51] == (None, 0, 0)
    assert got[52] == ("Menu", 1, 0)
    assert got[60] == ("copied story", 1, 0)  # exact copies count as one page
    kept = line_dedup.drop_frequent_lines(documents(spark, rows), ratio=0.5)
    assert kept.columns == documents(spark, rows).columns


def test_lines_of_near_copies_are_not_frequent(spark):
    lines = [prose(700 + i, 20) for i in range(12)]
    rows = []
    for i in range(30):  # one page, copied with another word added each time
        changed = list(lines)
        changed[i % 12] += f" edit{i}"
        rows.append((i, "\n".join(["Menu", *changed]), "site"))
    rows += [(100 + i, f"Menu\n{prose(800 + i, 30)}", "site") for i in range(30)]
    got = {r.doc_id: r.kept_text for r in line_dedup.mark_frequent_lines(documents(spark, rows)).collect()}
    assert got == {i: text.removeprefix("Menu\n") for i, text, _ in rows}


def test_long_menus_are_frequent(spark):
    # Pages that are mostly menu have four fifths of their words in common, but are no copies.
    menu = "\n".join(prose(850 + i, 15) for i in range(10))
    rows = [(i, f"{menu}\n{prose(900 + i, 12)}", "site") for i in range(40)]
    rows += [(100 + i, f"Home\n{prose(1000 + i, 9)}", "small") for i in range(3)] + [(200, "Home\nx", "single"), (201, "a\n" * 100_000 + "b", "site")]
    got = {r.doc_id: r.kept_text for r in line_dedup.mark_frequent_lines(documents(spark, rows)).collect()}
    assert got == {i: text.removeprefix(menu + "\n") if i < 100 else text.removeprefix("Home\n") if i < 200 else text for i, text, _ in rows}


def test_mix_meets_targets(spark, odd_rows):
    docs = documents(spark, odd_rows[:-1] + [(300 + i, prose(i, 50 + i), "bcd"[i % 3]) for i in range(200)])
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == docs.count()
    assert got["taken"].between(0, 3 * got["size"]).all()
    sizes = got.groupby("source", dropna=False)["size"].sum().sort_index()
    level_shares = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    targets = {k if isinstance(k, str) else None: (v["target"].iloc[0], v["taken"].sum()) for k, v in got.groupby("source", dropna=False)}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sizes.sum())
    assert all(abs(t - taken) <= 1 for t, taken in targets.values())
    free = [t / level_shares[k] for k, (t, _) in targets.items() if t < 3 * got[got["source"].isna() if k is None else got["source"] == k]["size"].sum() - 1e-6]
    assert max(free) == pytest.approx(min(free))
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == got.sort_values("doc_id")["taken"].tolist()


def test_taken_words_are_repeated_and_cut(spark):
    row = spark.sql("SELECT 'one  two\nthree' AS text, 3L AS size").select(
        mixing.take_words(F.col("text"), F.col("size"), F.lit(5)).alias("more"), mixing.take_words(F.col("text"), F.col("size"), F.lit(1)).alias("less")
    )
    assert tuple(row.first()) == (["one  two\nthree", "one  two"], ["one"])


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scores["held_out"] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in scores["doc_id"]]).all()
    held = scores[scores["held_out"]]
    assert (held["predicted"] == held["quality"]).mean() > 0.95


def test_quality_of_odd_texts(spark, odd_rows):
    docs = documents(spark, odd_rows)
    for labels in ([], [(1, 1), (2, 1)], [(1, 1), (10, 0), (4, None)]):
        network = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r.score for r in quality.score_quality(docs, network).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>x<b>y</b>\n z<br>w<p>second</p></article><div id=comments><p>nice</p></div><footer>f</footer>"
    )
    notice = "<div>All our pages carry this very long notice here</div>"
    rows = [
        (1, "http://h.org/a", page), (2, "http://h.org/b", None), (3, "http://h.org/c", ""), (4, None, "plain &lt;text"),
        (5, "http://k.org/1", f"<p>first page has its own words</p>{notice}"), (6, "https://K.org/2", f"{notice}<p>second page differs from it</p>"),
        (7, "http://other.org/2", notice), (None, "http://k.org/3", "<p>no id <!-- open"),
    ]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, start int")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got == {
        1: "A & B xy z w second", 2: "", 3: "", 4: "plain <text", 5: "first page has its own words", 6: "second page differs from it",
        7: "All our pages carry this very long notice here", None: "no id",
    }


def test_shared_phrases_and_copied_pages_keep_their_text(spark):
    phrase = "as we said before in one of our reports"
    rows = [(i, f"http://h.org/{i}", f"<p>{prose(1000 + i, 40)} {phrase if i < 3 else ''}</p>") for i in range(40)]
    rows += [(100 + i, f"http://two.org/{i}", f"<p>{prose(1100, 60)}</p>") for i in range(2)]
    rows += [(200 + i, f"http://near.org/{i}", f"<p>{prose(1200, 60)} edit{i}</p>") for i in range(2)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: page[3:-4].strip() for i, _, page in rows}


def main_texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}


def test_notices_inside_articles_are_found(spark):
    notice = "<p>Share this story with all your friends and family today</p>"
    rows = [(i, f"http://h.org/{i}", f"<main><h1>News</h1><p>{prose(1300 + i, 40)}</p>{notice}</main>") for i in range(10)]
    rows += [(100 + i, f"http://h.org/{i}?copy", f"<main><p>{prose(1400, 90)}</p></main><p>{prose(1500 + i, 9)}</p>") for i in range(5)]
    assert main_texts(spark, rows) == {i: f"News {prose(1300 + i, 40)}" for i in range(10)} | {100 + i: prose(1400, 90) for i in range(5)}


def test_menus_never_cut_into_the_article(spark):
    menu = "<div>Home News Sports Weather Travel Food Music Books The</div>"
    rows = [(i, f"http://h.org/{i}", f"{menu}<div>The {prose(1600 + i, 30)}</div>") for i in range(10)]
    assert main_texts(spark, rows) == {i: f"The {prose(1600 + i, 30)}" for i in range(10)}


@pytest.mark.parametrize("start,end", [
    ('<div class="site has-sidebar">', "</div>"), ('<div class="post share-enabled"><h1>T</h1>', "</div>"), ("<form action='/'>", "</form>"),
    ('<div class="widget"><main>', "</main></div>"), ('<div id="social"><article>', "</article></div>"),
])
def test_wrappers_are_no_asides(spark, start, end):
    body = f"<p>{prose(1700, 80)}</p><div class='share'>Tell others</div>"
    page = f"<nav>Home</nav>{start}{body}{end}<div class='comments'>{prose(1701, 30)}</div><footer>f</footer>"
    title = "T " if "<h1>" in start else ""
    text = main_texts(spark, [(1, "http://h.org/", page.replace("<div class='comments'>", "<div class='comments'><h1>Comments</h1>"))])[1]
    assert text == title + prose(1700, 80)


def test_pages_built_from_known_parts(spark):
    """The text is exactly that of the parts that belong to the article, in order."""
    rng = np.random.default_rng(17)
    rows, expected = [], {}
    for i in range(200):
        host = f"site{i % 3}.org"
        notice = f"<p>{host} will use your data to make this page better</p>"
        kept = [(f"<h{1 + n % 3}>News &amp; more</h{1 + n % 3}>", "News & more") if n % 4 == 0 else (f"<p>{prose(2000 + i * 9 + n, 25)}</p>", prose(2000 + i * 9 + n, 25)) for n in range(rng.integers(2, 8))]
        cut = ["<div class='ad'>Buy now</div>", "<script>x</script>", notice, "<aside>See also</aside>", "<ul class='share-links'><li>Mail</li></ul>"]
        parts = [part for part, _ in kept]
        for part in rng.permutation(cut)[: rng.integers(3, 6)]:
            parts.insert(rng.integers(1, len(parts) + 1), str(part))
        if notice not in parts:
            parts.append(notice)
        wrap = [("<article>", "</article>"), ("<div class='text'>", "</div>"), ("", "")][i % 3]
        rows.append((i, f"http://{host}/{i}", f"<header>Site</header><nav><a>Home</a></nav>{wrap[0]}{' '.join(parts)}{wrap[1]}<footer>f</footer>"))
        expected[i] = " ".join(text for _, text in kept)
    assert main_texts(spark, rows) == expected


def test_long_and_deeply_nested_pages():
    start = time.monotonic()
    deep = html_text.page_blocks("<div>" * 100_000 + "x" + "</section></div>" * 100_000 + "<p>y" * 100_000)
    assert len(deep) == 100_001 and time.monotonic() - start < 20


def test_empty_tables(spark):
    none = documents(spark, [])
    assert main_texts(spark, []) == {}
    assert remove_repeated(none).count() == 0
    assert similar_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert line_dedup.mark_frequent_lines(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = set(docs.columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert set(docs.columns) == columns
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() > 0


def test_pipeline_keeps_rows_apart_whatever_their_ids(spark):
    import corpus_pipeline

    one, two, three, four = (prose(900 + i, 80) for i in range(4))
    rows = [(1, one, "a"), (1, one, "a"), (None, two, "a"), (None, two, "a"), (None, three, "a"), (1, four, "a"), (0, four + " end", "a")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three, four + " end"])
    # With a single source, the mix takes every document once.
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    assert mixed.columns == documents(spark, rows).columns
    assert sorted(r.text for r in mixed.collect()) == sorted(text for _, text, _ in rows)


def test_pipeline_keeps_further_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    further = {name: F.col("doc_id") for name in ("quality_score", "text_taken", "score", "row", "id", "taken")}
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.mix_sources):
        for rows in (docs.withColumns(further), docs.withColumns(further).limit(0)):
            kept = stage(spark, rows, folder)
            assert set(kept.columns) == set(rows.columns)
            assert all(kept.where(F.col(name) != F.col("doc_id")).isEmpty() for name in further)


def test_digests(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.token_digests(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id]).hexdigest()
