"""Corpus operators against brute force, on small invented rows with nulls, empty texts, repeats and clashing columns."""

import hashlib
import random
import re
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tapelake.llm import contamination, hash_index, hosts, mixing, repeats, sharding, simhash, suffix_tree, token_counts, toxicity
from tapelake.llm.automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, source string, size int, shard string, score string, n_chars int"
BLANK, WORD = re.compile(r"[\x20\x09-\x0D]+"), re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "né", "To", "ru") for b in ("n", "s", "", "l", "x")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    texts += [texts[0], texts[0].replace(" ", "\n \t"), texts[1] + " end", passage + " a b", "x\n" + passage, "z " * 50]
    texts += ["", None, "  ", "one", " ".join(rng.choices(words, k=30000)), None]
    rows = [(i, t, rng.choice(["a", "b", None]), 1, "s", "t", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id", "a", 1, "s", "t", 5), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_url_parts_rules_and_reputation(spark, empty):
    urls = ["http://A.Example.net/en/x?q#f", "http://example.net", "https://u.com/de/#", "no url", None, "x://h?/p", "http://bad.org/1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    outcomes = spark.createDataFrame([("http://bad.org/", 1)] * 60 + [("http://ok.org/", 0)] * 60 + [("http://few.org/", 1), (None, 1), ("http://ok.org/", None)], "url string, bad int")
    reputation = hosts.host_reputation(outcomes)
    rate = {r["host"]: r for r in reputation.collect()}
    assert rate["bad.org"]["lower"] > 0.5 > rate["ok.org"]["upper"]
    assert rate["few.org"]["lower"] < 0.5 < rate["few.org"]["bad_rate"] < 1  # one outcome is shrunk towards its domain's kin
    found = {r["page_id"]: r for r in hosts.judge_urls(pages, reputation, [("block", "net/"), ("allow", "example.net/en/")]).collect()}
    assert [found[i]["host"] for i in range(7)] == ["a.example.net", "example.net", "u.com", "", "", "h", "bad.org"]
    assert [found[i]["path"] for i in range(4)] == ["/en/x", "", "/de/", ""]
    assert [(found[i]["rule"], found[i]["verdict"]) for i in (0, 1, 6)] == [("example.net/en/", "allow"), (None, "allow"), (None, "block")]
    assert hosts.judge_urls(pages, hosts.host_reputation(outcomes.limit(0))).count() == 7


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, rows, docs, empty):
    got = simhash.near_duplicates(docs).toPandas()
    want = {i: fingerprint(t) for i, t, *_ in rows if i is not None}
    seen = got.dropna(subset=["doc_id"])
    assert len(got) == len(rows) and all(want[i] == int(f, 16) for i, f in zip(seen.doc_id, seen.fingerprint))
    root = {i: i for i in want}
    for _ in want:
        for a in want:
            root[a] = min(root[b] for b in want if (want[a] ^ want[b]).bit_count() <= 2)
    assert all(root[i] == c for i, c in zip(seen.doc_id, seen.component_id))
    kept = simhash.keep_one_of_each(docs).toPandas()
    assert sorted(kept.doc_id.dropna()) == sorted(set(root.values())) and simhash.keep_one_of_each(empty).count() == 0


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    rng = random.Random(1)
    values = {rng.getrandbits(63) for _ in range(40)}
    for _ in range(400):  # chains of close values
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    split = []
    for limit in (10_000, 2):
        monkeypatch.setattr(simhash, "PAIRED_BUCKET", limit)
        pairs = [tuple(r) for r in simhash.close_pairs(frame).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
        root = {v: v for v in values}
        for _ in range(60):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        split.append(root)
    assert split[0] == split[1]


def test_exact_duplicates(rows, docs, empty):
    got = hash_index.exact_duplicates(docs, bucket_bytes=2000).toPandas()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(BLANK.sub(" ", t or ""), []).append(i)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    assert len(got) == len(rows) and got.kept.sum() == len(groups)
    for digest, part in got.groupby("text_sha256"):
        ids = by_digest[digest]
        assert (part.group_size == len(ids)).all() and (part.keep_id == min(i for i in ids if i is not None)).all() if any(i is not None for i in ids) else True
    assert hash_index.exact_duplicates(empty).count() == 0


def test_colliding_keys_are_told_apart_by_bytes(docs, rows, monkeypatch):
    loads = np.array([5, 1, 1, 1, 0, 0, 0, 9])
    directory = hash_index.grow_directory(loads, 5)
    assert list(directory) == sorted(directory, key=list(directory).index) and max(np.bincount(directory, loads)) == 9
    assert len(set(directory[:4])) > 1 and directory[7] != directory[5]


def test_repeated_passages(rows, docs, empty):
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    runs = Counter(tuple(w[a : a + 35]) for w in words for a in range(len(w) - 34))
    want = Counter()
    for w, (i, *_) in zip(words, rows):
        gone = {k for a in range(len(w) - 34) if runs[tuple(w[a : a + 35])] > 1 for k in range(a, a + 35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = repeats.remove_repeats(docs, 35).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(tuple(r) for r in got) == want and repeats.remove_repeats(empty).count() == 0


def test_suffix_automaton_matches_substrings():
    rng = random.Random(5)
    texts = [[rng.randrange(3) for _ in range(rng.randint(0, 12))] for _ in range(30)]
    known = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    auto, query = SuffixAutomaton(texts), [rng.randrange(4) for _ in range(400)]
    state = matched = 0
    for at, symbol in enumerate(query, 1):
        state, matched = auto.step(state, matched, symbol) if symbol < 3 else (0, 0)
        assert matched == max([n for n in range(1, 13) if n <= at and tuple(query[at - n : at]) in known], default=0)


@pytest.mark.parametrize("part_words", [200_000, 40])
def test_test_passages(spark, rows, docs, empty, part_words):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    sources = [rows[2][1] or "", rows[7][1], "To, KAN!", " ".join(fold(rows[10][1])[2:15]), rows[2][1], "", None]
    items = [(f"q{i}" if i != 3 else None, t) for i, t in enumerate(sources)]
    got = contamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string"), 10, part_words=part_words).select("row.doc_id", "n_words", "n_hit", "items").collect()
    want = Counter()
    for i, t, *_ in rows:
        w, hit, names = fold(t), set(), set()
        for name, item in items:
            x = fold(item)
            n = min(10, len(x))
            runs = {tuple(x[a : a + n]) for a in range(len(x) - n + 1)} if n else set()
            for a in range(len(w) - n + 1 if n else 0):
                if tuple(w[a : a + n]) in runs:
                    hit.update(range(a, a + n))
                    names |= {name} - {None}
        want[i, len(w), len(hit), tuple(sorted(names))] += 1
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in got) == want


def test_remove_items_cuts_the_passage_only(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, f"Keep (this) {passage}, and that." + " more" * 20, 0), (2, passage, 0), (3, "clean  text", 7), (4, None, None)], "doc_id int, text string, n_chars int")
    left = {r["doc_id"]: r for r in contamination.remove_items(docs, spark.createDataFrame([("q", passage)], "item_id string, text string")).collect()}
    assert left[1]["text"] == "Keep (this) and that." + " more" * 20 and left[1]["n_chars"] == len(left[1]["text"])
    assert set(left) == {1, 3, 4} and tuple(left[3]) == (3, "clean  text", 7) and left[4]["text"] is None


def test_toxicity_learns_from_document_labels(spark, empty):
    # Made-up documents; "grobble" stands for an insult.
    rng = random.Random(2)
    calm = ["sun", "tree", "road", "house", "river", "bread", "stone", "cloud"]
    text = lambda bad: ". ".join([" ".join(rng.choices(calm, k=6)) for _ in range(5)] + (["you grobble fool"] if bad else []))
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)] + [(900, None, False), (901, "", False)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 400] + [(None, 1), (5, None)], "doc_id int, toxic int")
    model = toxicity.fit_toxic_words(docs, labels)
    found = {r["row"]["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i]["score"] >= 0.3) == y for i, _, y in rows)
    assert found[400]["offences"] == ["you grobble fool"] and found[900]["score"] == 0
    assert toxicity.remove_toxic(docs, model).count() == sum(not y for *_, y in rows)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxic_words(empty, labels.limit(0))).count() == 0


def test_text_scores(spark, rows, docs, empty, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON", 20)
    got = suffix_tree.score_texts(docs, docs["doc_id"] % 5 != 1).toPandas()
    tokens = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(x for i, t, *_ in rows if i is not None and i % 5 != 1 for x in tokens(t))
    n, v = sum(counts.values()), len(counts)
    texts = {i: tokens(t) for i, t, *_ in rows if i is not None}
    assert len(got) == len(rows) and (got.train_tokens == n).all()
    for row, n_tokens, n_known, base in zip(got.row, got.n_tokens, got.n_known, got.base_score):
        if row["doc_id"] is not None:
            x = texts[row["doc_id"]]
            assert (len(x), sum(counts[y] > 0 for y in x)) == (n_tokens, n_known)
            assert base == pytest.approx(sum(np.log10((counts[y] + 0.5) / (n + 0.5 * (v + 1))) for y in x))
    assert suffix_tree.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_next_word_probabilities_sum_to_one(spark, monkeypatch):
    rng = random.Random(9)
    follow = {"a": "bc", "b": "ca", "c": "ab"}
    words = ["a"]
    for _ in range(6000):
        words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.9 else rng.choice("abc"))
    rest, add_level = {}, suffix_tree._add_level

    def recorded(*args):
        found = add_level(*args)
        rest.update((r["key"], r["gain"]) for r in found[1].collect())
        return found

    monkeypatch.setattr(suffix_tree, "_add_level", recorded)
    entries, sieves, _, unseen = suffix_tree.grow_tree(spark.createDataFrame([(" ".join(words[i : i + 100]),) for i in range(0, 6000, 100)], "text string"))
    adds = {r["key"]: r["base"] + r["gain"] for r in entries.collect()}

    def log_p(text, ended=False):
        tokens = suffix_tree._tokens(pa.RecordBatch.from_pydict({"text": [text]}))[0]
        tokens = tokens if ended else tokens[:-1]
        found = suffix_tree._sequences(tokens, np.array([0, len(tokens)]), sieves)[:-1]
        keys = [(at, int(key)) for places, hashes in found for at, key in zip(places, hashes.view(np.int64))]
        # What the last context leaves to words it doesn't list counts only once a word follows.
        return len(tokens) * unseen + sum(adds.get(key, 0) - (rest.get(key, 0) if at == len(tokens) - 1 else 0) for at, key in keys)

    assert len(rest) == 3  # each next word depends on one word only
    for context in ("a", "b", "a b", "c a"):
        total = sum(10 ** (log_p(f"{context} {nxt}", not nxt) - log_p(context)) for nxt in ("a", "b", "c", ""))
        assert total == pytest.approx(1, abs=0.01)


def test_contexts_seen_few_times_count_in_a_large_corpus(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 2000, 100_000)) for _ in range(12)]
    phrase = "north of the old mill"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *[phrase] * 4])] + [(99, phrase)], "doc_id int, text string")
    scored = suffix_tree.score_texts(docs, docs["doc_id"] < 99).where("row.doc_id = 99").first()
    assert scored["train_tokens"] > 1_200_000 and scored["score"] > scored["base_score"] + 10


def test_text_scores_hold_little_memory_beside_the_texts(spark, monkeypatch, tmp_path):
    map_batches = suffix_tree.map_batches

    def measured(df, function, schema):
        def run(batches):
            tracemalloc.start()
            yield from function(batches)
            (tmp_path / uuid.uuid4().hex).write_text(str(tracemalloc.get_traced_memory()[1]))
            tracemalloc.stop()

        return map_batches(df, run, schema)

    monkeypatch.setattr(suffix_tree, "map_batches", measured)
    monkeypatch.setattr(suffix_tree, "COMMON", 1000)
    rng = np.random.default_rng(8)
    texts = [(i, " ".join(f"w{x}" for x in rng.zipf(1.3, 20_000) % 5000)) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").coalesce(1)
    assert suffix_tree.score_texts(docs, docs["doc_id"] % 5 != 1).count() == 100
    assert max(int(f.read_text()) for f in tmp_path.iterdir()) < 110 << 20


def test_token_counts_match_best_splits(docs, rows, empty):
    pieces = {"▁": -3.0, "▁ka": -2.0, "n": -2.5, "▁k": -2.2, "an": -2.1, "a": -3.0, "▁To": -2.0, "s": -2.0, "l": -2.0, "lo": -1.9, "▁lo": -1.0}
    trie = token_counts.PieceTrie(pieces)

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(table[end - 1][0] + size * trie.unknown, table[end - 1][1] + size)]
            options += [(table[s][0] + pieces[word[s:end]], table[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            table.append(max(options, key=lambda o: o[0]))
        return table[-1][1]

    got = token_counts.count_tokens(docs, pieces).select("row.doc_id", "n_words", "n_tokens").collect()
    want = Counter((i, len(w := WORD.findall(t or "")), sum(best("▁" + x) for x in w)) for i, t, *_ in rows)
    assert Counter(tuple(r) for r in got) == want and token_counts.count_tokens(empty, pieces).count() == 0


def test_source_mix(spark, docs, empty):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), "abcd"[i % 10 // 3] if i % 10 < 9 else None) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"), [5.0, 2.0, 1.0], share=1.5).toPandas()
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len(t) // 2
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, [5.0, 2.0, 1.0, 5.0]))
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:  # share by weight; sources over their limit stop there
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if over else left * weight[s] / total for s in over or free}
        left, free = left - sum(target[s] for s in over), free - over if over else set()
    mixed["source"] = [r["source"] for r in mixed.row]
    for s in order:
        part = mixed[mixed.source.isna() if s is None else mixed.source == s]
        assert part.target.iloc[0] == pytest.approx(target[s]) and part.source_size.iloc[0] == sizes[s]
        assert abs((part["size"] * part.copies).sum() - target[s]) <= 20 and part.copies.max() <= 2
    assert mixing.mix_sources(docs, [1.0]).count() == docs.count() and mixing.mixed_documents(empty, [1.0]).count() == 0
    assert mixing.mixed_documents(docs, [1.0]).columns == docs.columns


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    rows = [(i, f"text {i % 1500 if i < 3000 else i} " * (1 + i % 1500 % 7)) for i in range(6000)] + [(9000 + i, "hot copy " * 4) for i in range(3000)]
    sharded = sharding.shard_documents(spark.createDataFrame(rows, "doc_id int, text string")).toPandas()
    loads = sharded.text.str.len().add(1).groupby(sharded.shard).sum()
    assert len(loads) == 8 and loads.max() / loads.min() < 1.03
    small = sharded[~sharded.text.str.startswith("hot")]
    assert (small.groupby("text").shard.nunique() > 1).mean() < 0.1
    copied = small[small.duplicated("text", keep=False)]
    assert copied.text.nunique() == 1500 and (copied.groupby("text").shard.nunique() == 1).all()
    assert sharding.shard_documents(docs).count() == docs.count() and sharding.shard_documents(empty).count() == 0


def test_a_group_larger_than_a_shard_splits_no_other(spark):
    rows = [(i, f"text {i % 2000} " * (1 + i % 2000 % 5)) for i in range(6000)] + [(9000 + i, "hot copy " * 10) for i in range(4000)] + [(20000, "long " * 9000)]
    sharded = sharding.shard_documents(spark.createDataFrame(rows, "doc_id int, text string")).toPandas()
    loads = sharded.text.str.len().add(1).groupby(sharded.shard).sum()
    assert len(sharded) == len(rows) and len(loads) == 8 and loads.max() / loads.min() < 1.03
    spread = sharded.groupby("text").shard.nunique()
    assert list(spread[spread > 1].index) == ["hot copy " * 10]


def test_linked_documents_gather_where_most_of_them_are(spark):
    # Two documents of each group start in one shard (node modulo 8), one in another.
    rows = [(g, 8 * (3 * g + k) + (g + (k == 2)) % 8, 10) for g in range(4000) for k in range(3)]
    rows += [(10**6 + i, i, 10) for i in range(4000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "grp long, node long, size long")).toPandas()
    linked = placed[placed.grp < 4000]
    assert len(placed) == len(rows) and (linked["shard"] == linked.grp % 8).all()
    assert placed.groupby("shard").size().between(1990, 2010).all()


def test_propagation_leaves_no_shard_beyond_its_limit(spark):
    # Every group has most of its bytes in shard 0, which has room for half of them.
    rows = [(g, 10, 2, [(6, g, 0), (4, g, 1 + g % 3)]) for g in range(4000)]
    groups = spark.createDataFrame(rows, "grp long, size long, n long, held array<struct<size: long, tie: long, shard: int>>")
    found = sharding.propagate(groups, 4, limit=24000).toPandas()
    loads = found.groupby("home")["size"].sum()
    assert len(found) == 4000 and loads.max() <= 24000 * 1.05 and loads[0] > 12000


def test_last_stage_of_corpus_gathers_copies_where_most_of_them_start(spark):
    rows = [(i, f"text {i % 2500:05}") for i in range(7500)] + [(10000 + i, f"other {i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    starts = docs.select("doc_id", F.pmod(sharding.node_columns()[1], F.lit(8)).alias("start"))
    placed = corpus_pipeline.shard(spark, docs, "").join(starts, "doc_id").toPandas()
    copied = placed[placed.text.str.startswith("text")]
    most = copied.groupby("text").start.agg(lambda s: s.mode().iloc[0] if s.duplicated().any() else -1)
    most = most[most >= 0]
    assert len(placed) == len(rows) and len(most) > 500
    assert (copied.groupby("text")["shard"].nunique() == 1).all()
    assert (copied.groupby("text")["shard"].first()[most.index] == most).all()


def test_hashes_are_found_in_a_table_whose_ranges_are_crowded_or_empty():
    rng = np.random.default_rng(3)
    table = np.unique(np.r_[rng.integers(0, 2**64, 5000, np.uint64), np.arange(40, dtype=np.uint64), np.uint64(2**63) + np.arange(30, dtype=np.uint64)])
    keys = np.r_[table, rng.integers(0, 2**64, 5000, np.uint64), np.uint64(50), np.uint64(2**64 - 2)]
    places = {int(k): i for i, k in enumerate(table)}
    found = suffix_tree._find(np.append(table, np.uint64(2**64 - 1)), suffix_tree._ranges(table), keys)
    assert found.tolist() == [places.get(int(k), -1) for k in keys]


def test_copies_in_several_batches_score_like_a_single_text(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON", 2)
    rows = [(i, f"red w{i % 7} blue w{i % 5} green w{i % 3}") for i in range(210)]
    scores = []
    for parts in (1, 6):
        docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(parts, "doc_id")
        found = suffix_tree.score_texts(docs, F.lit(True)).select("row.doc_id", "n_known", "base_score", "score").toPandas()
        scores.append(found.sort_values("doc_id").reset_index(drop=True))
    assert (scores[0].n_known == scores[1].n_known).all() and (scores[0].n_known == 7).all()
    assert np.allclose(scores[0].base_score, scores[1].base_score) and np.allclose(scores[0].score, scores[1].score)
