import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.exact_dedup import drop_copies, mark_copies
from foldwise.llm import near_dedup
from foldwise.llm.near_dedup import drop_near_copies, linked, near_duplicates, shared_buckets, signatures
from foldwise.llm.passages import shared_passages
from foldwise.llm.repeated_spans import remove_repeats

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold(text):
    return (text or "").translate(FOLD)


def shingles(text):
    words = fold(text).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def like(a, b):
    return sum((a & b).values()) >= 0.8 * sum((a | b).values())


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_copies(odd_documents, keep, best):
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[fold(r.text)].append(r.doc_id)
    got = mark_copies(odd_documents, keep=keep).collect()
    assert len(got) == odd_documents.count()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for digest, rows in itertools.groupby(sorted(got, key=lambda r: r.text_sha256), key=lambda r: r.text_sha256):
        rows, ids = list(rows), by_digest.pop(digest)
        stays = best((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        assert {(r.keep_id, r.group_size) for r in rows} == {(stays, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [stays]
    assert not by_digest
    left = drop_copies(odd_documents, keep=keep)
    assert left.columns == odd_documents.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in got if r.kept)


@pytest.mark.parametrize("block", [2, 5, 128])
def test_links_within_buckets_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "SHARD_ITEMS", 500)
    rng = random.Random(block)
    nodes, keys = {}, {}
    for group in range(6):  # each set drifts away from the one before it, so that links form chains
        items = set(range(1000 * group, 1000 * group + 30))
        for _ in range(rng.choice([3, 12, 30])):
            node = f"{rng.random():.12f}"
            items = set(items) - set(rng.sample(sorted(items), 2)) | {rng.randrange(10**6, 10**7) for _ in range(2)}
            nodes[node] = items
            keys[node] = {group // 2, *(10 + group * 3 + rng.randrange(3) for _ in range(2))}
    root = {n: n for n in nodes}
    links = [(a, b) for a, b in itertools.combinations(nodes, 2) if keys[a] & keys[b] and len(nodes[a] & nodes[b]) >= 0.8 * len(nodes[a] | nodes[b])]
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    buckets = shared_buckets(spark.createDataFrame([(n, k) for n, ks in keys.items() for k in ks], "node string, key long"))
    contents = spark.createDataFrame([(n, sorted(x)) for n, x in nodes.items()], "node string, items array<bigint>")
    found = {r.node: r.root for r in linked(buckets, contents, 0.8).collect()}
    assert len(links) > 20
    groups = lambda of: {frozenset(n for n in nodes if of(n) == r) for r in map(of, nodes)}
    assert groups(lambda n: found.get(n, n)) == groups(root.get)


def test_near_copies_against_all_pairs(odd_documents):
    rows = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).collect()
    bags = {r.doc_id: shingles(r.text) for r in rows if not (r.text or "").startswith("another text")}
    root = {i: i for i in bags}
    links = [(a, b) for a, b in itertools.combinations(bags, 2) if bags[a] and bags[b] and like(bags[a], bags[b])]
    for _ in bags:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    for r in got:
        if r.doc_id is not None and r.doc_id != 9:
            assert r.class_id == root[r.doc_id] and r.kept == (r.doc_id == r.class_id)
    left = drop_near_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert {r.doc_id for r in left.collect()} >= set(root.values())
    assert left.where("doc_id = 9 and text = 'another text under a used id'").count() == 1


def test_a_text_stays_if_only_another_text_of_its_id_is_a_near_copy(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "end"])), (2, "a text of its own"), (None, " ".join(words))]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {rows[0], rows[2], rows[3]} and len(left) == 3


def test_signatures_estimate_weighted_likeness():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 60, dtype=np.uint64)
    a, b = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    row = np.repeat([0, 1], 60)
    found = signatures(row, np.concatenate([items, items]), np.concatenate([a, b]), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_a_signature_does_not_depend_on_the_texts_beside_it():
    rng = np.random.default_rng(2)
    short, long = rng.integers(0, 2**63, 12, dtype=np.uint64), rng.integers(0, 2**63, 40_000, dtype=np.uint64)
    alone = signatures(np.zeros(12, int), short, np.ones(12, int), 1, 150)
    row = np.concatenate([np.zeros(12, int), np.repeat(np.arange(1, 101), 400)])
    among = signatures(row, np.concatenate([short, long]), np.ones(len(row), int), 101, 150)
    assert (alone[0] == among[0]).all()


def test_shared_passages_are_found_in_the_middle_of_paragraphs(spark, odd_documents):
    shared = "the committee met again on tuesday to hear the second report. nobody in the hall had read more than its first page before lunch."
    rows = [(1, f"Some opening words stand here. {shared} And then it ends."), (2, f"short\n{shared}"), (3, "nothing that any other text says is to be found in this one.")]
    got = shared_passages(spark.createDataFrame([*rows, (None, shared), (5, None), (6, "")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(2, 1)}
    texts = {i: t.encode() for i, t in rows}
    for r in got:
        stays = texts[r.keep_id][r.keep_first : r.keep_first + r.size]
        assert texts[r.doc_id][r.first : r.first + r.size] == stays and stays.decode() in shared
    pairs = {(r.doc_id, r.keep_id) for r in shared_passages(odd_documents).collect()}
    assert {(23, 22), (24, 22)} <= pairs and (10, 9) in pairs


def test_long_shared_runs_are_reported_and_stay_once(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinrstlo") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: [rng.choice(words) + rng.choice(["", "", "", "", ".", ",", ".\n", "\n"]) for _ in range(n)]
    shared = [prose(rng.randint(51, 250)) for _ in range(12)]  # made up: pasted anywhere, also across short lines
    edited = " ".join(w.strip(".,\n") for w in prose(80))
    texts = []
    for i in range(60):
        parts = [prose(rng.randint(5, 90)) for _ in range(3)]
        texts.append(" ".join(w for part in (parts[0], shared[i % 12], parts[1], shared[i * 5 % 12] if i % 4 == 0 else [], parts[2]) for w in part))
    texts += [f"one\n{edited}\ntwo", f"three\n{edited.replace(' ', ' changed ', 1)}\nfour"]
    got = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    gone = {}
    for r in got:
        gone.setdefault(r.doc_id, set()).update(range(r.first, r.first + r.size))
    # every second and later occurrence, in the order of ids, should go, and little else
    wanted = covered = 0
    for part in shared:
        plain, seen = " ".join(part), False
        for i, text in enumerate(texts[:60]):
            at = text.find(plain)
            while at >= 0:
                if seen:
                    wanted += len(plain)
                    covered += len(gone.get(i, set()) & set(range(at, at + len(plain))))
                else:
                    assert len(gone.get(i, set()) & set(range(at, at + len(plain)))) < 0.1 * len(plain)
                seen, at = True, text.find(plain, at + 1)
    assert covered >= 0.9 * wanted > 0
    assert sum(map(len, gone.values())) <= 1.02 * wanted + len(edited) + 20
    assert len(gone[61]) >= len(edited) and 60 not in gone


def test_repeated_spans_against_all_windows(spark, odd_documents):
    periodic = [(100, "aaaa " * 850 + "b"), (101, "x " + "aaaa " * 300), (102, "ab" * 450 + "c"), (103, "c" + "ab" * 400)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(periodic, "doc_id int, text string"))
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    starts = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = Counter()
    for i, text in rows:
        gone = np.zeros(len(text) + 1, int)
        for k in range(len(text) - 399):
            if starts[text[k : k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        want[i, len(text), bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    got = remove_repeats(documents).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    for r in got:
        assert r.n_bytes - len(r.kept) == sum(r.spans[1::2]) - sum(r.spans[::2]) and r.spans == sorted(set(r.spans))


def test_empty_tables(no_documents):
    for result in (mark_copies, drop_copies, near_duplicates, drop_near_copies, shared_passages, remove_repeats):
        assert result(no_documents).count() == 0


def test_a_text_that_makes_up_most_rows(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "the same words in every row of this table").otherwise(F.concat(F.lit("own "), "id")).alias("text"))
    got = mark_copies(rows)
    assert got.where("kept").count() == 301 and got.where("group_size = 2700 and keep_id = 1").count() == 2700
    assert near_duplicates(rows).where("kept").count() == 301
