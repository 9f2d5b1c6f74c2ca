"""Queries over a folder of corpus tables, against brute-force versions.  All rows are made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import lexical_search, queries
from marquee.llm.mixing import mix_sources


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    """A folder with documents and labels, and their rows."""
    draw = random.Random(9)
    more = [" ".join(draw.choices(["the", "a", "Ab", "CD", "e#", "é", "word", "日本"], k=draw.randint(90, 130))) for _ in range(40)]
    more += [f"{t} unlike{i}" for i, t in enumerate(more[:20])] + [" ".join(map(str, range(n))) for n in (99, 100, 120)] * 2 + ["a b\x1cc"] * 3
    rows = [(1000 - 3 * i, t, draw.choice(["en", "fr", None, ""]), draw.choice(["b", "a", "Z", "é", None])) for i, t in enumerate([*texts, *more])]
    labels = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i, *_ in rows if i % 2]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "The CD, a e#; Word 7 日本"), (2, texts[12]), (2, "ab c d ab"), (3, None), (4, "!"), (None, "the"), (5, "word " * 500 + " ".join(texts[6].split()[:300]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, {i: (q, t) for i, q, t in labels}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": "doc_id long, text string, lang string, source string", "labels": "doc_id long, quality int, toxic int",
                         "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def failures(rows):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                              "D": bool(re.search("[#$%&*|]", text)), "E": i > first[text]}


def test_filter_orders(spark, corpus, empty_corpus):
    folder, rows, labels = corpus
    facts = list(failures(rows))
    assert all(len({f[x] for *_, f in facts}) == 2 for x in "ABCDE")
    want, shapley = {}, Counter()
    for part in {p for _, p, _ in facts}:
        own = [(i, f) for i, p, f in facts if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, x in enumerate(order, 1):
                gone = [i for i, f in left if f[x]]
                left = [(i, f) for i, f in left if not f[x]]
                shapley[part, x] += len(gone)
                want[part, order, step] = (len(left), len(gone), sum(f[x] for _, f in own) - len(gone), sum(f[x] and sum(f.values()) == 1 for _, f in own),
                                           sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
    got = {(r.part, r.filter_order, r.step): r for r in queries.filter_orders(spark, folder).collect()}
    assert {k: (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for k, r in got.items()} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got.values())
    assert queries.filter_orders(spark, empty_corpus).count() == 0


def test_mixed_documents(spark, corpus, empty_corpus):
    folder, rows, _ = corpus
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    own = Counter()
    for i, _, _, source in rows:
        own[source] += size[i]
    weight = dict(zip(sorted(own, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(own), strict=False))
    target, left = {}, 1.5 * sum(own.values())
    while full := [s for s in weight if s not in target and left * weight[s] / sum(w for x, w in weight.items() if x not in target) > 2 * own[s]]:
        target |= {s: 2 * own[s] for s in full}
        left = 1.5 * sum(own.values()) - sum(target.values())
    open_ = [s for s in weight if s not in target]
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    assert 0 < len(open_) < len(own)
    got, taken, cut = queries.mixed_documents(spark, folder).collect(), Counter(), Counter()
    assert sorted(r.doc_id for r in got) == sorted(size)
    source = {i: s for i, _, _, s in rows}
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], own[s]) and r.target == pytest.approx(target[s])
        copies = target[s] / own[s]
        assert int(copies) * r.size <= r.taken <= min(2, int(copies) + 1) * r.size
        taken[s] += r.taken
        cut[s] += r.size > 0 and r.taken % r.size > 0
    assert all(abs(taken[s] - target[s]) <= 2 and cut[s] <= 1 for s in own)
    again = queries.mixed_documents(spark, folder).repartition(7).collect()
    assert sorted(again) == sorted(got)
    assert queries.mixed_documents(spark, empty_corpus).count() == 0


def test_draws_are_fair(spark):
    """Over many sources with the same sizes, each size's document is taken as often as it should, within five standard deviations."""
    docs = spark.createDataFrame([(s * 200 + i, "w " * (1 + i % 7), f"s{s}") for s in range(60) for i in range(200)], "doc_id long, text string, source string")
    taken = Counter()
    for r in mix_sources(docs, docs.select("source", F.lit(1).alias("weight")).distinct(), 0.3).collect():
        taken[r.doc_id % 200] += r.taken / r.size
    assert all(abs(taken[i] - 18) < 5 * (60 * 0.3 * 0.7) ** 0.5 for i in range(200))


def brute_ranking(docs, items, k):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(own)) for i, text in docs if (own := cut(text))]
    n, total, df = len(docs), sum(own.total() for _, own in docs), Counter(w for _, own in docs for w in own)
    out = []
    for item, text in items:
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in cut(text)}
        score = lambda own: sum(w * (10**9 * own[t] // (1000 * own[t] + 20 * (50 + 50 * own.total() * n // total))) for t, w in weight.items() if own[t])
        best = sorted((-s, i) for i, own in docs if (s := score(own)) > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return Counter(out)


def test_ranked_documents(spark, corpus, empty_corpus):
    folder, rows, _ = corpus
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = brute_ranking([r[:2] for r in rows], items, 50)
    assert Counter(map(tuple, queries.ranked_documents(spark, folder).collect())) == want and len({i for i, *_ in want}) == 4
    assert queries.ranked_documents(spark, empty_corpus).count() == 0


def test_blocks_bound_scores(spark, tmp_path, monkeypatch):
    """Documents on different subjects: whole blocks are left out, and the result is the same as without."""
    draw = random.Random(1)
    subjects = [[f"s{s}w{i}" for i in range(40)] for s in range(12)]
    docs = [(i, " ".join(draw.choices(subjects[i % 12], k=30) + draw.choices(["of", "and", "in", "to"], k=draw.randint(5, 30)))) for i in range(6000)]
    items = [(s, " ".join(["of", "and", *draw.sample(subjects[s], 8)])) for s in range(12)]
    lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), f"{tmp_path}/index")
    ranked = lexical_search.rank_documents(spark, f"{tmp_path}/index", spark.createDataFrame(items, "item_id int, text string"), 10)
    assert Counter(map(tuple, ranked.collect())) == brute_ranking(docs, items, 10)
    row = spark.read.parquet(f"{tmp_path}/index").toArrow().to_batches()[0]
    weights = {w: 1000 for w in row.column("terms")[0].as_py().split()}
    segment, read = lexical_search.Segment({n: row.column(n)[0] for n in row.schema.names}, weights), []
    monkeypatch.setattr(segment, "scores", lambda docs, own, scores=segment.scores: read.append(len(docs)) or scores(docs, own))
    assert len(segment.best(lexical_search.words(items[0][1]), 10, np.zeros(0, np.int64))[0]) == 10
    assert 10 <= sum(read) < 1500
