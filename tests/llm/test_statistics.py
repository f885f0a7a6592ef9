"""Phrases, fingerprints and whitening against brute-force versions on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tenantlake.llm import fingerprints, phrases, whitening

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _collocations(rows, least, top):
    counts, sizes, found = {}, Counter(), {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    for lang, count in counts.items():
        wanted = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in wanted.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                 if 100 * b >= 80 * wanted[q[i : i + k]]}
        scored = []
        for p in wanted.keys() - inner:
            score, k = min((2_000_000 * wanted[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -wanted[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, sizes[lang], -score)
    return found


def test_collocations(spark):
    pick = random.Random(9)
    words = ["a", "B", "b", "c", "d", "é", "É", "x" * 50] + [f"w{i}" for i in range(30)]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(n))
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(text(pick.randint(0, 300)), pick.choice(["en", "fr", "und", None, ""])) for _ in range(60)]
    rows += [(f"{passage}, {text(5)}", "en")] * 8 + [(None, "en"), ("", None), (" \n.", "de"), ("b " * 90, "fr"), ("one two", "it")]
    frame = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    result = phrases.collocations(frame, least=5, top=40).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in result} == _collocations(rows, 5, 40)
    assert {r.run_words for r in result if r.phrase.startswith("p3 ")} <= {12}


def test_runs_end_before_a_rare_run(spark):
    """Words that often follow each other, in orders that mostly don't repeat."""
    pick, least = random.Random(4), 12
    texts = [" ".join(pick.choices("abcdef", k=70)) + pick.choice(["", " p q r s t"]) for _ in range(20)]
    counts, expected = Counter(), Counter()
    for words in map(str.split, texts):
        counts.update(tuple(words[i : i + k]) for k in (2, 3) for i in range(len(words) - k + 1))
    for words in map(str.split, texts):
        for i in range(len(words)):
            n = 1
            while n < 4 and i + n < len(words) and counts[tuple(words[i + max(0, n - 2) : i + n + 1])] >= least:
                n += 1
            expected[" ".join(words[i : i + n])] += 1
    frame = spark.createDataFrame([(t, "en") for t in [*texts, None, ""]], "text string, lang string").repartition(3)
    assert {r.phrase: r.n for r in phrases.edges(frame, least).collect()} == expected


def _fingerprint(text):
    words = (text or "").translate(FOLD).encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, differ):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= differ and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_fingerprints(documents, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHINGLES", 7)
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    groups = _components(prints, 3)
    found = fingerprints.near_fingerprints(documents).collect()
    assert {r.id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(found) == len(texts) > len(set(groups.values()))


@pytest.mark.parametrize("block", [1 << 14, 20])
def test_links_between_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains and clusters: each new one is 1 to 5 bits from an earlier one
        p = pick.choice(prints)
        for bit in pick.sample(range(30), pick.randint(1, 5)):
            p ^= 1 << bit
        prints.append(p)
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = [(p - (p >> 63 << 64),) for p in prints.values()]
    links = fingerprints._links(spark.createDataFrame(signed, "print long"), 3).collect()
    at = {p[0]: i for i, p in enumerate(signed)}
    linked = {(at[x.a], at[x.b]) for x in links}
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in linked)
    group = {i: i for i in prints}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert group == _components(prints, 3)


def test_parts_cover_all_differences():
    even = np.full((8, 256), 1000.0)
    for n in (10, 10**5, 10**8, 10**11):
        parts = fingerprints.best_parts(even * n / 256000, n, 3)
        assert sum(t + 1 for _, _, t in parts) == 4
        assert all(a[1] <= b[0] for a, b in zip(parts[:-1], parts[1:], strict=True))
    assert max(t for _, _, t in parts) > 0  # many fingerprints take wider parts


def test_eigenvectors_of_clustered_values():
    pick = np.random.default_rng(0)
    for values in ([1, 1 + 1e-9, 1 + 2e-9, 5, 5, 3, 0.1, 1e-8], np.linspace(1, 2, 64), np.ones(10), np.zeros(3)):
        turn = np.linalg.qr(pick.standard_normal((len(values),) * 2))[0]
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        exact = vectors.astype(np.longdouble)
        assert np.abs(exact.T @ exact - np.eye(len(values))).max() < 4e-16
        assert np.abs(exact.T @ matrix @ exact - np.diag(found)).max() < 1e-14
        assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14)


def test_whitening(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((400, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 20), (903, [None] + [0.0] * 19), (904, [float("inf")] * 20), (905, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(3)
    found = whitening.whiten(frame).collect()
    x = [[int(np.floor(64 * float(c))) + 1000000 for c in v] for v in vectors]
    distinct = sorted(set(map(tuple, x)))
    n, total = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    assert Counter(r.id for r in found) == dict.fromkeys(range(400), 16) and {r.n for r in found} == {n}
    centred = np.array([[(n * c - s) / n for c, s in zip(v, total, strict=True)] for v in x])
    first = {v: i for i, v in reversed(list(enumerate(map(tuple, x))))}
    values, axes = np.linalg.eigh(np.cov(centred[list(first.values())].T, bias=True))
    wanted = (centred @ axes / np.sqrt(values))[:, ::-1]
    mine = np.zeros((400, 16))
    for r in found:
        assert int(r.deviation) == sum((n * c - s) ** 2 for c, s in zip(x[r.id], total, strict=True))
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-12
        mine[r.id, r.component - 1] = r.whitened
    assert np.abs(mine * np.sign((mine * wanted[:, :16]).sum(axis=0)) - wanted[:, :16]).max() < 1e-9


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [2.0, 3.0]), (None, [2.0, 3.0]), (3, [2.0, 3.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame).collect()
    assert sorted(str(r.id) for r in found) == ["1", "1", "3", "3", "None", "None"]
    assert {(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in found} == {(1, 0, None, 0.0, 0.0)}


def test_nothing_to_work_on(spark, empty):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    texts = empty.withColumn("lang", F.lit("en"))
    for result in (phrases.collocations(texts), fingerprints.near_fingerprints(empty), whitening.whiten(vectors)):
        assert result.collect() == []
