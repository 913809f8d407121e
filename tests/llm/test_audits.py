"""Resampling, source divergence and nearest neighbours against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from applause.llm import divergence, neighbours, queries, resample
from tests.llm.conftest import SCHEMA, corpus, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def written(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_crc_of_every_run_of_words():
    words = prose(5, 40).encode().split() + ["Ünï".encode(), b"x" * 70_000, b"0"]
    expected = [zlib.crc32(b" ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert resample.run_crcs(words, 3).tolist() == expected
    assert resample.run_crcs([], 3).tolist() == []


def expected_draw(rows, target, seed=2024):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in words(text)]

    here = Counter(b for _, text in rows for b in buckets(text))
    there = Counter(b for text in target for b in buckets(text))
    s, t = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    out = []
    for doc_id, text in rows:
        gain = [math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in buckets(text)]
        weight = sum(gain) // len(gain) if gain else 0
        drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(gain), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    best = sorted((-score, doc_id) for doc_id, n, _, score in out if n >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(best[: 10 * len(best) // 100])}
    return sorted((*row, ranks.get(row[0])) for row in out)


def test_draw_by_likeness(spark, odd_texts, scratch_dir):
    target = [prose(900), None, prose(901).upper()] * 50
    texts = [*odd_texts, *(prose(i, 25) for i in range(300)), *(prose(900 + i % 2, 40) for i in range(40))]
    written(corpus(spark, texts), scratch_dir, "documents")
    written(spark.createDataFrame([(str(i), x) for i, x in enumerate(target)], "item_id string, text string"), scratch_dir, "benchmark")
    found = sorted(tuple(x) for x in queries.documents_like_benchmark(spark, scratch_dir).collect())
    assert found == expected_draw(list(enumerate(texts)), target)
    drawn = {x[0] for x in found if x[4] is not None}
    alike = set(range(len(texts) - 40, len(texts)))
    assert len(drawn & alike) / len(alike) > 2 * len(drawn - alike) / (len(texts) - len(alike))


def test_draw_from_odd_tables(spark, odd_docs, no_docs):
    target = spark.createDataFrame([(None,)], "text string")
    found = resample.resample(odd_docs, target).collect()
    assert len(found) == odd_docs.count()
    assert {(x.n_features, x.weight) for x in found if x.n_words == 0} == {(0, 0)}
    assert resample.resample(no_docs, target).collect() == []


def expected_divergence(rows, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, within in docs.items():
        kept = [t for t, n in within.items() if n >= 10]
        sources = [s for g, s in counts if g == lang]

        def shares(n, kept=kept):
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n[x] for x in kept) + 2 * len(kept)) for t in kept}

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(Counter({t: sum(counts[lang, s][t] for s in sources) for t in kept}))
        for s in sources:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 22, 64])
def test_source_divergence(spark, scratch_dir, monkeypatch, cells):
    chance = random.Random(3)
    terms = [x for x in {w for i in range(6) for w in prose(i, 80).split()}]
    rows = [("en", f"s{i % 5}", " ".join(chance.choices(terms[i % 5 * 9 :], k=60))) for i in range(200)]
    rows += [("de", None, "Über über ÜBER 7x7"), ("de", "é", None)] * 12 + [(None, None, None), (None, "a", "x"), ("en", "blank", "")]
    docs = spark.createDataFrame([(i, text, lang, source, "", "", "") for i, (lang, source, text) in enumerate(rows)], SCHEMA)
    written(docs, scratch_dir, "documents")
    # Many tasks for a small table, so that terms of one source are dealt out.
    monkeypatch.setattr(divergence, "COMPARED", cells)
    found = sorted(tuple(x) for x in queries.source_divergence(spark, scratch_dir).collect())
    assert found == expected_divergence(rows)


def test_divergence_of_no_documents(spark, no_docs):
    assert divergence.divergence(no_docs).collect() == []


def nearest_by_comparing_all(vectors, asking, k):
    out = {}
    fit = {i: np.array(v, float) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    for i in filter(asking, fit):
        out[i] = sorted(((-float(fit[i] @ v), j) for j, v in fit.items() if j != i))[:k]
    return out


def found_near(spark, vectors, k=20):
    table = spark.createDataFrame(vectors, "id bigint, vector array<double>")
    out = defaultdict(list)
    for row in sorted(neighbours.nearest(table, F.col("id") % 20 == 0, k).collect()):
        out[row.query_id].append((-row.score, row.id))
        assert row.rank == len(out[row.query_id])
    return dict(out)


def test_few_vectors_are_compared_exactly(spark):
    chance = np.random.default_rng(1)
    vectors = [(i, (v * (1 + i % 7)).tolist()) for i, v in enumerate(chance.normal(size=(90, 6)))]
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    vectors += [(100 + i, v) for i, v in enumerate(odd)] + [(200 + i, vectors[20][1]) for i in range(30)]
    found, expected = found_near(spark, vectors), nearest_by_comparing_all(vectors, lambda i: i % 20 == 0, 20)
    assert found.keys() == expected.keys()
    for i, near in expected.items():
        assert [j for _, j in found[i]] == [j for _, j in near]
        assert np.allclose([s for s, _ in found[i]], [s for s, _ in near])


def test_few_candidates_and_none(spark):
    assert found_near(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.5, 0.0])]) == {0: [(-1.0, 1), (-0.5, 2)]}
    assert found_near(spark, [(0, [1.0])]) == {}
    assert found_near(spark, []) == {}


def test_graph_search_finds_nine_in_ten(spark, monkeypatch):
    # Blocks of 250 leave most of the graph to the rounds of joins.
    monkeypatch.setattr(neighbours, "BLOCK", 250)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(40, 24))
    vectors = [(i, (centres[i % 40] + chance.normal(size=24)).tolist()) for i in range(4000)]
    found, expected = found_near(spark, vectors), nearest_by_comparing_all(vectors, lambda i: i % 20 == 0, 20)
    hits = [len({j for _, j in found[i]} & {j for _, j in near}) for i, near in expected.items()]
    assert sum(hits) >= 0.9 * 20 * len(expected)
