"""Ranked search against scoring every document for every item, on words made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tapelake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, id string, n int, score string"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranking(docs, query, top):
    held = [(d, terms(t)) for d, t in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for d, c in held:
        spread, score = 25 + (75 * sum(c.values()) * n_docs) // max(length, 1), 0
        for t, times in terms(query).items():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score += times * weight * ((10**9 * c[t]) // (1000 * c[t] + 8 * spread)) if t in c else 0
        if score > 0:
            out.append((-score, d is None, d))
    return [(i, d, -s) for i, (s, _, d) in enumerate(sorted(out, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = ["Zoë", "x1", "ß", "the", "a", "of", *(f"w{i}" for i in range(400))]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, often, k=rng.randint(1, 200)))) for i in range(3000)]
    docs += [(4000 + i, docs[17][1]) for i in range(900)]  # many copies, so scores tie
    docs += [(None, docs[17][1]), (5000, None), (5001, ""), (5002, "--!"), (5003, " ".join(rng.choices(words, k=40000))), docs[3], docs[3]]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(12)]
    return docs, [*items, (12, docs[17][1]), (13, None), (14, "?"), (15, "unheard of-word"), (None, "THE x1 x1")]


@pytest.mark.parametrize("part_terms", [60, 200_000])
def test_ranks_as_if_every_document_were_scored(spark, corpus, part_terms):
    docs, items = corpus
    frame = spark.createDataFrame([(d, t, "i", 1, "s") for d, t in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id int, text string, rank int")
    got = {}
    for r in search.rank_documents(frame, asked, top=10, part_terms=part_terms).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    for item, text in items:
        assert sorted(got.get(item, [])) == ranking(docs, text, 10), item


def test_empty_tables(spark, corpus):
    none = spark.createDataFrame([], SCHEMA)
    item = spark.createDataFrame([(1, "the"), (1, "the")], "item_id int, text string")
    docs = spark.createDataFrame([(5, "the cat", "i", 1, "s"), (6, "a dog", "i", 1, "s")], SCHEMA)
    assert search.rank_documents(none, item).count() == 0
    assert search.rank_documents(docs, item.limit(0)).count() == 0
    assert [r["doc_id"] for r in search.rank_documents(docs, item).collect()] == [5, 5]  # a repeated item is ranked twice
