"""Text measures and learnt limits against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tapelake.llm import quality
from tapelake.llm.words import window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id int, text string, lang string, source string, n_words string, measure int"


def counts(text, run=5):
    text = text or ""
    words, seen, lines, repeats = WORD.findall(text), set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines, repeats = lines + 1, repeats + (line in seen)
            seen.add(line)
    runs = [tuple(words[i : i + run]) for i in range(len(words) - run + 1)]
    times, covered = Counter(runs), set()
    for i, r in enumerate(runs):
        covered.update(range(i, i + run) if times[r] > 1 else ())
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, repeats, len(covered))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    plain = [" ".join(rng.choice(["on", "the", "wäy", "house", "windows", "x"]) + rng.choice(["", ",", "\n"]) for _ in range(rng.randint(20, 400))) for _ in range(600)]
    odd = [None, "", " \n\t ", "\n\na\n\na\r\na\n", "a b c d e a b c d e", "é# $% && <|>", "one", "same line\n" * 3000, "z" * 300_000 + "\n" + "z" * 300_000, "\na", "a\n", "a b c d e f\x0b a b c d e"]
    return odd + plain


def test_counts_of_whole_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", None, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["row"]["doc_id"]: tuple(r[c] for c in quality.COUNTS) for r in quality.measure_texts(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_merged_sketches_give_quantiles_of_all_rows(spark):
    rng = np.random.default_rng(1)
    lengths = {("en", "a"): rng.integers(300, 900, 500), ("en", None): rng.integers(200, 400, 300)}
    rows = [({"lang": k[0], "source": k[1]}, 100, int(v), 0, 1, 0, 0) for k, values in lengths.items() for v in values]
    measured = spark.createDataFrame(rows, "row struct<lang:string,source:string>, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    for keys, values in ((["lang", "source"], lengths["en", None]), (["lang"], np.concatenate(list(lengths.values())))):
        found = quality.quantiles(quality.sketch(measured), keys, (0.25, 0.5, 0.75)).where("measure = 'word_length'")
        row = next(r for r in found.collect() if r.asDict().get("source") is None)
        assert row["docs"] == len(values) and np.allclose(row["q"], np.quantile(values / 100, (0.25, 0.5, 0.75), method="inverted_cdf"), rtol=0.011)


def test_limits_follow_each_source(spark):
    rng = random.Random(8)

    def text(words, n=150):
        return " ".join(rng.choice(words) for _ in range(n))

    short, long = ["an", "it", "so", "one"], ["metaphysics", "considerations", "notwithstanding"]
    rows = [(i, text(short), "en", "chat", "x", 1) for i in range(300)] + [(1000 + i, text(long), "en", "law", "x", 1) for i in range(300)]
    rows += [(5001, text(long), "en", "chat", "x", 1), (5002, text(short), "en", "law", "x", 1), (5003, "# | " * 80, "en", "chat", "x", 1), (5004, "so it\n" * 80, "en", "chat", "x", 1)]
    rows += [(6001, text(short), "en", "new", "x", 1), (6002, "# | " * 80, "xx", None, "x", 1), (6003, None, None, None, None, None), (6004, "it", "en", "chat", "x", 1), (6004, "it", "en", "chat", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality.remove_unusual(docs)
    assert kept.columns == docs.columns
    # A source or language with few documents is judged by those around it.
    assert sorted({r[0] for r in rows} - {r["doc_id"] for r in kept.collect()}) == [5001, 5002, 5003, 5004, 6002]
    assert kept.where("doc_id = 6004").count() == 2


def test_small_and_empty_corpora_have_no_limits(spark):
    docs = spark.createDataFrame([(1, "### |||", "en", "a", "x", 1), (2, "a b", "en", "a", "x", 1)], SCHEMA)
    assert quality.remove_unusual(docs).count() == 2 and quality.remove_unusual(docs.limit(0)).count() == 0


def test_runs_of_the_same_words_in_another_order_differ():
    words = np.arange(1, 8, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for size in range(2, 8):
        orders = np.array([np.roll(words[:size], i) for i in range(size)] + [np.r_[words[:size][[j if k == i else i if k == j else k for k in range(size)]]] for i in range(size) for j in range(i)])
        hashes = {int(window_hashes(order, size)[0]) for order in orders}
        assert len(hashes) == len({tuple(o) for o in orders.tolist()})
