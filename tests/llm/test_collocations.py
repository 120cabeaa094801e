"""Collocations compared with counts of every phrase by itself."""

import re
from collections import Counter, defaultdict

import pytest

from kgframe.llm import collocations as module
from kgframe.llm.collocations import collocations, frequent_pairs

SCHEMA = "text string, lang string, n int, phrase string"


def plain_collocations(rows, size, least, percent, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, size + 1) for i in range(len(words) - n + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, words), a in phrases.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, words[i : i + n]] = max(a, longer[lang, words[i : i + n]])
    found = defaultdict(list)
    for (lang, words), a in phrases.items():
        if (lang, words) in longer and 100 * longer[lang, words] >= percent * a:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, some in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:top], 1)
    }


@pytest.mark.parametrize("size,least,percent,top", [(3, 10, 50, 2000), (2, 3, 50, 5), (4, 4, 80, 100)])
def test_collocations_equal_single_counts(spark, data_dir, size, least, percent, top):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows += [(None, "en"), ("", None), (" \t ", "xx"), ("!?", "en"), ("New  York is. NEW\tYORK was\x0bnew york", None), ("É é É é", "und")] * 4
    got = collocations(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA), size, least, percent, top)
    assert {tuple(row) for row in got.collect()} == plain_collocations(rows, size, least, percent, top)


def test_counts_whose_product_passes_64_bits(spark):
    # 1000000 * a * a is 1.6e19 here, more than a long can hold.
    text = "a b\n" * 10_000
    (row,) = collocations(spark.createDataFrame([(text, "en", 0, "x")] * 400, SCHEMA)).collect()
    assert (row.phrase, row.a, row.n, row.score) == ("a b", 4_000_000, 8_000_000, 1_000_000)


def test_rare_pairs_do_not_add_up(spark, monkeypatch):
    monkeypatch.setattr(module, "PAIR_CELLS", 64)
    rare = [("\n".join(f"a{i} b{i}" for i in range(2000)), "en", 0, "x")]
    assert frequent_pairs(spark.createDataFrame(rare, SCHEMA), 10).collect() == []
    (row,) = frequent_pairs(spark.createDataFrame([*rare, ("a b\n" * 10, "en", 0, "x")], SCHEMA), 10).collect()
    assert row.bits.bit_count() == 1


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
