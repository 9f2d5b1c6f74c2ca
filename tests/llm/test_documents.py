"""Operators on documents, against brute-force versions over the same rows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, repeated_runs
from marquee.llm.near_duplicates import near_duplicate_classes, similar_pairs, without_near_duplicates, least_matches
from marquee.llm.quality import score_quality
from marquee.llm.repeated_runs import remove_repeated_runs
from marquee.llm.sharding import communication_matrix, shuffle_into_shards


def test_sharding_is_a_permutation_with_exact_sizes(docs, no_docs):
    rows = shuffle_into_shards(docs, 7, rows_a_bucket=5).collect()
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert shuffle_into_shards(no_docs).count() == 0


def test_sharding_is_uniform(spark):
    """Over many seeds each row reaches each shard equally often, within five standard deviations."""
    table = spark.range(12).repartition(3).checkpoint()
    counts = Counter()
    for seed in range(60):
        counts.update((r.id, r.shard) for r in shuffle_into_shards(table, 3, seed).collect())
    assert all(abs(counts[i, s] - 20) < 5 * (60 * 2 / 9) ** 0.5 for i in range(12) for s in range(3))


def test_counts_of_billions_of_rows():
    """Partitions send all their rows, shards are filled, and counts scatter as hypergeometric ones do."""
    rows, room = np.full(4000, 1_000_000), np.array([1_000_000_000, 3_000_000_000])
    counts = communication_matrix(rows, room, 1)
    assert (counts.sum(1) == rows).all() and (counts.sum(0) == room).all()
    spread = (1_000_000 * 3 / 16) ** 0.5
    assert abs(counts[:, 0].std() / spread - 1) < 0.06 and abs(counts[:2000, 0].mean() - 250_000) < 5 * spread / 2000**0.5


def brute_runs(rows, least):
    """Lines in runs of so many words of which all lines occurred in a row before."""
    seen, gone = set(), Counter()
    for doc, text in sorted(rows):
        lines = [(line.strip(), len(line.split())) for line in text.split("\n") if line.split()]
        out = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(n for _, n in lines[a:b]) >= least:
                    run = tuple(line for line, _ in lines[a:b])
                    out |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        gone[doc] = len(out)
    return gone


def brute_words(rows, least):
    """Places of words in runs of so many words that occurred before, wherever their lines end."""
    seen, gone = set(), {}
    for doc, text in sorted(rows):
        own, gone[doc] = text.split(), set()
        for a in range(len(own) - least + 1):
            run = tuple(own[a : a + least])
            gone[doc] |= set(range(a, a + least)) if run in seen else set()
            seen.add(run)
    return gone


def test_repeated_runs(spark, docs, no_docs, words):
    got = {r.doc_id: r for r in remove_repeated_runs(docs).collect()}
    want = brute_runs({(r.doc_id, r.text) for r in docs.collect() if r.text is not None and r.doc_id is not None}, 50)
    assert {i: got[i].removed_lines for i in want} == dict(want)
    assert got[0].text is None and got[9].text == "" and got[8].removed_lines == 0
    assert got[12].text.count("\n") == 1 and got[11].text.count("\n") == 2
    draw = np.random.default_rng(1)
    lines = [" ".join(words[i : i + 1 + i % 4]) for i in range(12)]
    rows = [(i, "\n".join(lines[j] for j in draw.integers(0, 12, 25))) for i in range(60)]
    found = {r.doc_id: r for r in remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()}
    whole, gone = brute_runs(rows, 6), brute_words(rows, 6)
    assert all(found[i].removed_lines >= whole[i] for i in found)
    for i, text in rows:
        assert found[i].text.split() == [w for at, w in enumerate(text.split()) if at not in gone[i]]
        assert found[i].removed_words == len(gone[i])
    assert remove_repeated_runs(no_docs).count() == 0


def test_repeated_runs_inside_lines(spark, words):
    """Made-up texts share passages that begin and end inside lines, of 49 to 54 words, each broken into lines elsewhere."""
    draw = np.random.default_rng(4)
    line = lambda n: " ".join(draw.choice(words, n))
    rows = []
    for i, size in enumerate([49, 50, 51, 54] * 5):
        shared = line(size).split()
        for copy in range(2):
            cut = int(draw.integers(1, size))
            rows.append((2 * i + copy, f"{line(30)} {' '.join(shared[:cut])}\n  {' '.join(shared[cut:])} {line(20)}\n\n{line(5)}"))
    rows += [(100, "again " * 300), (101, "again " * 200), (102, "one two three\n" * 100)]
    table = spark.createDataFrame([*rows, (1, line(70)), (1, None)], "doc_id long, text string")
    gone = brute_words(rows, 50)
    assert [len(gone[i]) for i in (1, 3, 5, 7)] == [0, 50, 51, 54]
    found = Counter((r.doc_id, tuple((r.text or "").split()), r.removed_words) for r in remove_repeated_runs(table).collect())
    want = Counter((i, tuple(w for at, w in enumerate(text.split()) if at not in gone[i]), len(gone[i])) for i, text in rows)
    assert not want - found and sum(found.values()) == len(rows) + 2


def test_hashes_of_words_follow_white_space(words, monkeypatch):
    # Made-up text with white space of all kinds.
    text = "a\x1cb\u3000c  \xa0d\x85a\u2003bé é\x00 é " + " \n".join(words[:50]) + " a\t"
    for stretch in (1 << 16, 3):
        monkeypatch.setattr(repeated_runs, "STRETCH", stretch)
        hashes = repeated_runs.Runs(5).words(text).tolist()
        assert len(hashes) == len(text.split()) and len(set(zip(text.split(), hashes, strict=True))) == len(set(hashes)) == len(set(text.split()))
    assert len(repeated_runs.Runs(5).words(" \n")) == len(repeated_runs.Runs(5).words("")) == 0


def brute_matches(text, items, size):
    found, hit, own = set(), set(), decontamination.words(text)
    for item, passage in items:
        words = decontamination.words(passage)
        for a in range(max(1, len(words) - size + 1) if words else 0):
            window = words[a : a + size]
            for b in range(len(own) - len(window) + 1):
                if own[b : b + len(window)] == window:
                    found.add(item)
                    hit |= set(range(b, b + len(window)))
    return hit, found


@pytest.mark.parametrize("pass_characters", [32_000_000, 300])
def test_decontamination(spark, docs, no_docs, texts, monkeypatch, pass_characters):
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", pass_characters)
    passage = texts[30] + " other " + " ".join(texts[8].split()[40:70]).upper()
    items = [("a", passage), ("b", "one"), ("c", None), ("d", ""), ("e", texts[12].split("\n")[1]), ("e", "naïve"), ("f", "not there at all")]
    index = decontamination.build_index(docs).checkpoint()
    rows = decontamination.search_index(index, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            hit, found = brute_matches(texts[r.doc_id], items, 10)
            assert {p for s in r["spans"] for p in range(s["first"], s["last"])} == hit
            assert set(r["items"]) == found and len(r["items"]) == len(found)
    empty = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.search_index(index, empty).where(F.size("spans") > 0).count() == 0
    assert decontamination.search_index(decontamination.build_index(no_docs), empty).count() == 0


def test_only_phrases_that_may_occur_are_looked_up(words):
    draw = np.random.default_rng(11)
    own = list(draw.choice(words, 5000))
    known = {w.encode(): i for i, w in enumerate(dict.fromkeys(own))}
    segment = decontamination._segment(0, pa.array([1]), [np.array([known[w.encode()] for w in own], np.int32)], [len(own)], known)
    terms, ends, places = (segment.column(n)[0].as_py() for n in ("terms", "ends", "places"))
    there = [" ".join(own[i : i + size]) for i, size in ((0, 10), (70, 10), (4990, 10), (300, 4))]
    mixed = [" ".join(draw.choice(own, 40)) for _ in range(2000)]
    phrases = decontamination.Phrases(list(enumerate(there + mixed)), 10)
    near, looked_up = phrases._near, []
    phrases._near = lambda *segment: looked_up.extend(near(*segment)) or np.array(looked_up)
    found = {w for w, _ in phrases.find(terms.split(), np.frombuffer(ends, "<i4"), np.frombuffer(places, "<i4"), 0)}
    assert {i for w in found for i in phrases.owners(w)} == {0, 1, 2, 3}
    assert set(looked_up) == found


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "the red and quick fox"), (2, "the red quick fox"), (3, "fox red"), (4, "red x x x x quick fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red quick fox")], "item_id long, text string")
    index = decontamination.build_index(docs)
    found = lambda slack: {r.doc_id for r in decontamination.search_index(index, items, slack=slack).where(F.size("spans") > 0).collect()}
    assert found(0) == {2}
    assert found(1) == {1, 2}


def brute_classes(rows, share=0.8):
    sets = defaultdict(list)
    for i, text in rows:
        words = (text or "").lower().split()
        sets[frozenset(tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))) if words else frozenset()].append(i)
    keys, label = list(sets), {}
    for k in keys:
        label[k] = min(sets[k])
    links = Counter()
    pairs = [(a, b) for n, a in enumerate(keys) for b in keys[:n] if a and b and len(a & b) >= share * len(a | b)]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {k: new if v == old else v for k, v in label.items()}
    return Counter((i, label[k], len(sets[k]), links[k]) for k in keys for i in sets[k])


def test_near_duplicates(spark, docs, no_docs, words, monkeypatch):
    named = docs.where("doc_id is not null")
    pick = lambda df: Counter((r.doc_id, r.class_id, r.copies, r.n_links) for r in df.collect())
    assert pick(near_duplicate_classes(named)) == brute_classes([(r.doc_id, r.text) for r in named.collect()])
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len({c for _, c, _, _ in brute_classes([(-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()])})
    assert near_duplicate_classes(no_docs).count() == 0
    # One large group, which is compared in several blocks.
    draw, base = np.random.default_rng(2), [words[i] for i in range(120)]
    rows = []
    for i in range(150):
        own = list(base)
        for at in draw.integers(0, 120, draw.integers(0, 4)):
            own[at] = f"new{draw.integers(0, 9)}"
        rows.append((i, " ".join(own)))
    monkeypatch.setattr("marquee.llm.near_duplicates.BLOCK", 20)
    assert pick(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_classes(rows)


def test_pruning_drops_only_hopeless_pairs():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 400, 350)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(40)]
    got = {(a, int(b)) for a, others in similar_pairs(sets, None, 0.5, least_matches(0.5, 1e-6)) for b in others}
    want = {(a, b) for a in range(40) for b in range(a + 1, 40) if 2 * len(np.intersect1d(sets[a], sets[b])) >= len(np.union1d(sets[a], sets[b]))}
    assert got == want


def test_quality_learns_what_labels_mark(spark, docs, no_docs, words):
    """Made-up junk is in capitals with marks; a third of the rows are held out."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(600):
        own = list(draw.choice(words, 40))
        rows.append((i, " ".join(w.upper() + "!!" for w in own) if i % 2 else " ".join(own) + "."))
    table = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600) if i % 3] + [(3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(0, 600, 3)]) > 0.97
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(no_docs, labels).count() == 0
