import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import mixing, url_filter, vector_search
from foldwise.llm.mixing import apportion, mix, mixed_rows, targets
from foldwise.llm.quality import FEATURES, classify, documents_quality, fit, keep_good
from foldwise.llm.url_filter import judge, spread
from foldwise.llm.vector_search import top_products


def test_sainte_lague_against_seat_by_seat():
    rng = np.random.default_rng(4)
    for _ in range(50):
        shares = rng.integers(0, 1000, rng.integers(1, 9)).tolist()
        seats, given = int(rng.integers(0, 60)), [0] * len(shares)
        if sum(shares):
            for _ in range(seats):
                given[max(range(len(shares)), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))] += 1
        assert apportion(shares, seats) == given


def test_targets_share_the_excess():
    assert targets([10, 100, 100], [3, 1, 2], 210, 2) == [20.0, 190 / 3, 380 / 3]
    assert targets([5, 0], [1, 1], 100, 2) == [10.0, 0.0]
    assert targets([], [], 0, 2) == []


def test_mix_keeps_to_its_limits(odd_documents, no_documents):
    got = mix(odd_documents).collect()
    again = mix(odd_documents.repartition(2)).collect()
    order = lambda rows: sorted(map(str, rows))
    assert order(got) == order(again) and len(got) == odd_documents.count()
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    aims = {(r.source_size, r.target) for r in got}
    assert math.isclose(sum(target for _, target in aims), 1.5 * sum(r.size for r in got))
    for _, target in aims:
        assert abs(sum(r.taken for r in got if r.target == target) - target) <= 16
    assert mixed_rows(odd_documents).columns == odd_documents.columns
    assert mix(no_documents).count() == mixed_rows(no_documents).count() == 0


def test_mix_over_many_shards(odd_documents, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    got = mix(odd_documents).collect()
    assert max(r.source_size for r in got) > 4 * 2000 and len(got) == odd_documents.count()
    sources = sorted({r.source for r in odd_documents.collect()}, key=lambda s: (s is None, s or ""))
    sizes = [sum(len(re.findall(mixing.WORD, r.text or "")) for r in odd_documents.collect() if r.source == s) for s in sources]
    aims = targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), 2)
    assert {(r.source_size, r.target) for r in got} == set(zip(sizes, aims))
    for size, aim in zip(sizes, aims):
        taken = sum(r.taken for r in got if (r.source_size, r.target) == (size, aim))
        assert abs(taken - aim) <= mixing.BLOCK * (2 + size // 2000)  # each shard rounds its quota to whole blocks
    assert all(0 <= r.taken <= 2 * r.size for r in got)


def test_discriminant_against_plain_densities(spark):
    rng = np.random.default_rng(8)
    n = 400
    label = (rng.random(n) < 0.6).astype(int)
    vectors = rng.normal(size=(n, FEATURES)) * (1 + label[:, None]) + label[:, None] * 0.3
    rows = [(v.tolist(), int(k)) for v, k in zip(vectors, label)] + [([9.0] * FEATURES, None), ([9.0] * FEATURES, 7)]
    model = fit(spark.createDataFrame(rows, "vector array<double>, label int"), shrinkage=0.2)
    overall = np.diag(vectors.var(0) + 1e-6)
    heights = []
    for k in (0, 1):
        own = vectors[label == k]
        spread_, off = 0.8 * np.cov(own.T, bias=True) + 0.2 * overall, vectors - own.mean(0)
        distance = np.einsum("ij,ij->i", off @ np.linalg.inv(spread_), off)
        heights.append(np.log(len(own) / n) - 0.5 * np.linalg.slogdet(spread_)[1] - 0.5 * distance)
    np.testing.assert_allclose(model.score(vectors), 1 / (1 + np.exp(heights[0] - heights[1])), rtol=1e-6, atol=1e-12)


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = documents_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right, n, kept, good = got.selectExpr(
        "sum(int(predicted = quality))", "count(*)", "sum(int(predicted = 1 and quality = 1))", "sum(quality)"
    ).first()
    assert right / n > 0.97 and kept / good > 0.98


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(3, None), (None, 1), (999, 1)], "doc_id long, quality int")
    got = classify(odd_documents, labels).collect()
    assert len(got) == odd_documents.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert keep_good(odd_documents, labels).columns == odd_documents.columns
    assert classify(no_documents, labels).count() == 0
    assert classify(odd_documents, labels.limit(0)).where("score = 1").count() == odd_documents.count()


@pytest.mark.parametrize("shard_rows", [vector_search.SHARD_ROWS, 90])
def test_products_against_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(700, 6)), 1)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6), (None, [9.0] * 6), (1100, [])]
    got = top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * points.astype(np.float32).astype(float))
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    few = spark.createDataFrame([(0, [1.0]), (1, [3e9, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_products(few, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1, 256 * 256 * 3 * 10**9)]
    assert top_products(few.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [url_filter.BROADCAST_BYTES, -1])
def test_urls_by_rule_and_by_links(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "http://Good.org/a?x", '<a href="https://Mid.net/x">'), (2, "http://mid.net/", "<a href=//far.net>"), (3, "http://far.net/", None),
        (4, "http://evil.com/de/x", ""), (5, "http://linker.net", '<a href="http://evil.com/">'), (6, None, None), (7, "no scheme", ""),
        (8, "https://www.example.org/es/1#t", ""), (9, "https://example.org/en/12", ""), (10, "http://notorg/", ""), (10, "http://notorg/", ""),
    ]
    got = sorted(tuple(r) for r in judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got[:1] + got[3:5] == [(1, "good.org", "/a", "org/", "allow"), (4, "evil.com", "/de/x", "com/de/", "block"), (5, "linker.net", "", None, "block")]
    assert got[5:7] == [(6, "", "", None, "allow"), (7, "", "", None, "allow")]
    assert [r[3:] for r in got[7:]] == [("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), (None, "allow")]
    assert judge(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [f"h{i}.net" for i in range(20)] + ["evil.com"]
    rows = [(i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(zip(hosts, hosts[1:]))] + [(20, "http://evil.com/de/x", '<a href="http://h19.net/">')]
    got = judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 21 and {r.verdict for r in got} == {"block"}


def test_spread_against_solved_equations(spark):
    rng = np.random.default_rng(5)
    n = 30
    links = np.triu(rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.15)) + np.diag(np.full(n - 2, 1), 2) + np.diag([3], 1 - n)
    trust, distrust = rng.integers(1, 9, n) * (rng.random(n) < 0.2), rng.integers(1, 9, n) * (rng.random(n) < 0.2)
    rows = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links))]
    seeds = [(f"h{i}", float(trust[i]), float(distrust[i])) for i in np.flatnonzero(trust + distrust)]
    got = spread(
        spark.createDataFrame(rows, "source string, target string, n long"), spark.createDataFrame(seeds, "host string, trust double, distrust double")
    ).collect()
    np.fill_diagonal(links, 0)

    def solved(ways, start):
        parts = ways / np.maximum(ways.sum(1, keepdims=True), 1)
        return np.linalg.solve(np.eye(n) - 0.85 * parts.T, 0.15 * start)

    want = np.stack([solved(links, trust), solved(links.T, distrust)], 1)
    found = np.zeros((n, 2))
    for r in got:
        found[int(r.host[1:])] = r.trust, r.distrust
    np.testing.assert_allclose(found, want, rtol=1e-4, atol=1e-9)
