import random
import re
from collections import Counter, defaultdict

import pytest

from easel.llm import phrases
from easel.llm.phrases import collocations


def scan(rows, least, top):
    """The same ranking from a dictionary of all phrases."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for d in range(1, min(5, len(words) - i) + 1):
                    f[lang][tuple(words[i : i + d])] += 1
    out = []
    for lang, counts in f.items():
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        best = []
        for p, a in common.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up(seed, size):
    rng = random.Random(seed)
    vocabulary = ["The", "the", "of", "é", "Été", "x#1", "b\x00c", "<a>", "zz", "long" * 30]
    set_phrase = "one two three four five six "
    rows = []
    for _ in range(size):
        text = "".join(rng.choice(vocabulary) + rng.choice(["  ", " ", " ", "\t", ", ", "\n", " "]) for _ in range(rng.randrange(40)))
        rows.append((text + rng.choice(["", set_phrase, set_phrase * 3, set_phrase.upper()]), rng.choice(["en", "de", None, ""])))
    return [*rows, (None, "en"), ("", "fr"), (" . ", "fr"), ("only", "es")]


@pytest.mark.parametrize("least,top", [(3, 2000), (20, 30)])
def test_equals_a_scan_of_all_phrases(spark, least, top):
    rows = made_up(least, 400)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    assert sorted(map(tuple, collocations(docs, least, top).collect())) == scan(rows, least, top)


def test_split_prefixes_and_batches(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 200)
    rows = made_up(1, 300)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(map(tuple, collocations(docs, 5, 50).collect())) == scan(rows, 5, 50)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
