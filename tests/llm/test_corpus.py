"""The corpus operators against brute-force versions on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantlake.llm import (
    mixing, near_copies, neighbours, packing, quality, queries, sharding, substrings, token_files, toxicity, warc,
)
from tenantlake.llm.tokens import Encoder, encoder, tokenizer_text


def test_repeated_passages_go(documents, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    runs = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    rows = substrings.remove_repeats(documents).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 0
    for r in rows:
        w, gone = words[r.doc_id], set()
        for i in range(len(w) - 34):
            if runs[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
        assert r.text == (texts[r.doc_id] if not gone else kept.decode()) and r.id == "other"


def _groups(texts, percent=80):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = {i: (t or "").translate(fold).encode().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("block", [near_copies.BLOCK, 300])
def test_near_copy_groups(documents, texts, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)  # a small one cuts the group into many
    found = near_copies.near_copy_groups(documents).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == _groups(texts)


@pytest.mark.parametrize("seed", range(40))
def test_links_connect_what_brute_force_connects(seed):
    rng = np.random.default_rng(seed)
    sets = []
    for _ in range(rng.integers(2, 40)):
        s = rng.integers(3) * 100 + np.arange(rng.integers(10, 25))
        changed = rng.random(len(s)) < 0.1
        s[changed] = rng.integers(1000, 1050, changed.sum())
        sets.append(np.unique(s).astype(np.uint64))
    first = None if seed % 2 else int(rng.integers(1, len(sets)))
    pairs = [
        (a, b) for b in range(len(sets)) for a in range(b if first is None else min(b, first))
        if (first is None or b >= first)
        and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    ]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        return group

    found = near_copies.divide_skip(sets, 80, first)
    assert set(found) <= set(pairs) and groups(found) == groups(pairs)


@pytest.mark.parametrize("percent", [50, 67, 80, 90])
def test_linked_sets_share_a_run(percent):
    rng = np.random.default_rng(percent)
    linked = 0
    for _ in range(2000):
        base = rng.integers(0, 2**64, rng.integers(1, 80), np.uint64)
        change = rng.random() * (100 - percent) / 100
        a, b = (np.unique(np.r_[base[rng.random(len(base)) >= change * less], rng.integers(0, 2**64, int(change * more * len(base)), np.uint64)])
                for less, more in rng.random((2, 2)).round())
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * len(np.union1d(a, b)) and both and not np.array_equal(a, b):
            linked += 1
            assert len(np.intersect1d(near_copies.shared_runs(a, percent), near_copies.shared_runs(b, percent)))
    assert linked > 200


def test_texts_that_quote_each_other_stay_apart(spark):
    # Made-up sets: each has a tenth of its shingles in common with the next one.
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 2**64, 200, np.uint64) for _ in range(60)]
    for a, b in zip(sets, sets[1:]):
        b[:20] = a[-20:]
    copy = sets[0].copy()
    copy[100] += np.uint64(1)
    rows = [(i, len(s), bytearray(np.sort(s).tobytes())) for i, s in enumerate([*sets, copy])]
    found = near_copies.families(spark.createDataFrame(rows, "id long, n long, shingles binary"), 80).collect()
    assert {(r.id, r.family) for r in found} == {(0, 0), (60, 0)}


def test_one_of_each_keeps_the_first(documents, texts):
    kept = {r.doc_id for r in near_copies.one_of_each(documents).collect()}
    assert kept == {g for _, g in _groups(texts).values()}


def test_mix_meets_its_targets(documents, texts):
    rows = mixing.mix(documents, [5, 2, 1], 1.5).collect()
    assert rows == mixing.mix(documents, [5, 2, 1], 1.5).collect()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert max(r.copies for r in rows) <= 2
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(documents, [5, 2, 1], share=1.5).collect())
    assert mixed == Counter({r.id: r.copies for r in rows if r.copies})


def test_nested_columns_stay(spark):
    rows = spark.sql("""select id as doc_id, repeat(concat(id div 2, ' word '), 20) as text, map('k', id) as tags,
        array(map(id, 'v')) as more, named_struct('a b', id, 'c', named_struct('d-e', 'x')) as nested from range(6)""")
    kept = substrings.remove_repeats(rows).collect()
    assert {(r.doc_id, r.tags["k"], r.more[0][r.doc_id], r.nested["a b"], r.nested.c["d-e"]) for r in kept} == {
        (i, i, "v", i, "x") for i in range(6)}
    placed = sharding.assign_shards(rows, "doc_id", 2).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(s, i) for s in range(2) for i in range(3)]
    assert all(r.tags == {"k": r.doc_id} for r in placed)


def test_shards_are_equally_long(spark):
    rows = sharding.assign_shards(spark.range(1003).withColumnRenamed("id", "tick"), "tick", 24).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} == {41, 42}
    assert len({r.tick for r in rows}) == 1003 and sum(r.moved for r in rows) < 250


def test_one_more_shard_moves_few_keys(spark):
    keys = spark.range(100_000).withColumnRenamed("id", "tick")
    before, after = (sharding.assign_shards(keys, "tick", n).select("tick", F.col("shard").alias(f"s{n}")) for n in (24, 25))
    both = before.join(after, "tick")
    assert both.where("s24 != s25").count() < 20_000
    sizes = [r["count"] for r in both.groupBy("s25").count().collect()]
    assert set(sizes) == {4000}


def test_quality_measures_and_shared_lines(spark):
    pick = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{x}" for x in pick.integers(0, 900, 60)) + "\nShared  Line", "host") for i in range(30)]
    rows += [(30, "shared line\n" * 3 + "own", "host"), (31, None, None), (32, "a b c a b c * é\na b\na b", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.id: r for r in quality.quality_verdicts(frame, F.col("n_words") < 2).collect()}
    assert [found[i].kept for i in (0, 30, 31, 32)] == [True, False, False, True]
    assert found[0].shared_words == 2 and found[30].shared_words == 6 and found[30].n_dup_lines == 2
    assert (found[32].n_words, found[32].word_chars, found[32].n_symbols, found[32].n_repeat_words) == (12, 12, 1, 6)
    kept = {r.doc_id: r.text for r in quality.filter_documents(frame, F.col("n_words") < 2).collect()}
    assert kept[0] == rows[0][1].split("\n")[0] and kept[32] == rows[32][1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_whole_text_encoding(name):
    from tokenizers import Tokenizer

    pick = np.random.default_rng(4)
    parts = ["a", "B", " ", " ", "  ", "\n", "\t", "é", "́", "'s", "1", "!", ", ", "_", "-", "\x1c", "\xa0", "<|endoftext|>"]
    rows = ["".join(pick.choice(parts, pick.integers(0, 25))) for _ in range(3000)]
    definition = tokenizer_text(name)
    whole = Tokenizer.from_str(definition)
    encode = encoder(definition)
    wanted = [x.ids for x in whole.encode_batch(rows, add_special_tokens=False)]
    assert [np.frombuffer(x, encode.dtype).tolist() for x in encode.encode(rows)] == wanted


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_latin_words_need_the_model_alone(name, monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_text(name)
    rows = ["Straße ÉTÉ naïve Ǆ ªº", "".join(filter(str.isalpha, map(chr, range(0x130)))), "plain Words"]
    wanted = [x.ids for x in Tokenizer.from_str(definition).encode_batch(rows, add_special_tokens=False)]
    encode = Encoder(definition)
    monkeypatch.setattr(encode, "_whole", None)
    assert [np.frombuffer(x, encode.dtype).tolist() for x in encode.encode(rows)] == wanted


def _ids(texts, name, end):
    encode = encoder(tokenizer_text(name))
    found = encode.encode([t or "" for t in texts.values()])
    return {i: [*np.frombuffer(x, encode.dtype).tolist(), end] for i, x in zip(texts, found, strict=True)}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(documents, texts):
    files = token_files.write_token_files(documents, tokenizer_text("byte_bpe_50k.json"), 2, length=64)
    rows, at = {r.id: r for r in token_files.read_documents(files).collect()}, 0
    for i, ids in _ids(texts, "byte_bpe_50k.json", 2).items():
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (at, len(ids), _crc(ids))
        at += len(ids)


def test_packing_places_every_id_once(documents, texts):
    pieces = packing.pack(documents, tokenizer_text("word_bpe_49k.json"), 1, length=128).collect()
    for i, ids in _ids(texts, "word_bpe_49k.json", 1).items():
        at = 0
        for p in sorted((p for p in pieces if p.id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), _crc(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert sorted(sizes.values())[1:] == [128] * (len(sizes) - 1)


def test_nearest_documents_by_all_terms():
    pick = np.random.default_rng(8)
    ids = [np.minimum(pick.zipf(1.3, pick.integers(1, 200)), 900) for _ in range(150)]
    bags, mean = [Counter(x.tolist()) for x in ids], np.mean([len(x) for x in ids])
    in_docs, used = Counter(t for b in bags for t in b), pick.random(150) < 0.3
    index = packing.Index(ids)
    for seed in range(150):
        score = np.zeros(150)
        for i, bag in enumerate(bags):
            for t in bags[seed].keys() & bag.keys():
                idf = np.log1p((150 - in_docs[t] + 0.5) / (in_docs[t] + 0.5))
                score[i] += idf * bag[t] * 2.2 / (bag[t] + 1.2 * (0.25 + 0.75 * len(ids[i]) / mean))
        found = index.nearest(seed, used)
        assert set(found) == set(np.flatnonzero((score > 0) & ~used))
        assert (np.diff(score[found]) < 1e-4).all()


def test_used_documents_leave_the_index_and_the_rest_keep_their_order():
    pick = np.random.default_rng(9)
    ids, used = [pick.integers(0, 60, 20) for _ in range(100)], np.zeros(100, bool)
    index = packing.Index(ids)
    for seed in pick.permutation(100):
        used[seed] = True
        everyone = packing.Index(ids).nearest(seed, np.zeros(100, bool))
        assert index.nearest(seed, used).tolist() == everyone[~used[everyone]].tolist()
    assert len(index._docs) == 0


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/1", page), (5, None, page), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (9, "u", None), (None, "u", page)]
    found = warc.read_archives(warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    kinds = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in found}
    size = len(page.encode())
    assert kinds == {("urn:page:1", "revisit", "urn:page:5", size), ("urn:page:5", "response", None, size),
                     ("urn:page:3", "response", None, 5), ("urn:page:4", "response", None, 5),
                     ("urn:page:9", "response", None, 0), ("urn:page", "response", None, size)}


def test_pages_with_very_long_urls_are_read_back():
    url = "http://a/" + "x" * (3 << 20)
    data = warc._member("1", url, b"page", None, "2025-01-01T00:00:00Z")
    rows = list(warc.salvage(lambda at, n: data[at : at + n], len(data)))
    assert [(r.get("record_id"), r.get("target_uri"), r.get("payload")) for r in rows] == [("urn:page:1", url, b"page")]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_gets_past_damage(packed):
    make = warc._member if packed else warc.record
    parts = [make(str(i), "u", os.urandom(3000), None, "2025-01-01T00:00:00Z") for i in range(6)]
    damaged = bytearray(parts[2])
    damaged[1500:1510] = b"corrupted!"  # deliberately broken for this test
    data = parts[0] + parts[1] + bytes(damaged) + parts[3] + b"junk" + parts[4] + parts[5][:-40]
    rows = list(warc.salvage(lambda at, n: data[at : at + n], len(data)))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"urn:page:{i}" for i in (0, 1, 3, 4)]
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    assert gaps == [(len(parts[0] + parts[1]), len(parts[2])), (len(b"".join(parts[:4])), 4), (len(b"".join(parts[:5])) + 4, len(parts[5]) - 40)]


def test_nearest_vectors(spark):
    pick = np.random.default_rng(6)
    centres = pick.standard_normal((12, 16))
    vectors = (centres[pick.integers(0, 12, 1500)] + 0.4 * pick.standard_normal((1500, 16))).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, part_size=150).collect()
    hits, exact = 0, vectors.astype(float)
    for q in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        scores = (exact * exact[q]).sum(axis=1)
        assert [r.rank for r in own] == list(range(1, 21)) and all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set([i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]))
    assert len(found) == 75 * 20 and hits >= 0.9 * 75 * 20


def test_ties_go_to_the_smallest_ids(spark):
    vectors = np.eye(64, dtype=np.float32)
    vectors[:, 0] = 1  # all have the same product with the first
    rows = [(100 - i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") == 100, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(37, 1.0), (38, 1.0), (39, 1.0)]


def test_toxicity_on_held_out_texts():
    pick = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]
    labels = np.column_stack([pick.random(1500) < 0.5, pick.random(1500) < 0.2]).astype(int)
    rows = [" ".join([*pick.choice(words, 80), *["plain"] * a, *[f"vile{pick.integers(50)}"] * b]) for a, b in labels]
    chain = toxicity.train_chain(pa.array(rows[:1000]), labels[:1000])
    found = chain.probabilities(chain.inputs(*toxicity.distinct_words(pa.array(rows[1000:])), 500)) >= 0.4
    assert (found == labels[1000:].astype(bool)).mean() > 0.97


def test_empty_tables(spark, empty):
    json = tokenizer_text("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        substrings.remove_repeats(empty), near_copies.near_copy_groups(empty), mixing.mix(empty, [1.0]),
        sharding.assign_shards(empty, "doc_id", 3), quality.filter_documents(empty, queries.base_rules_failed()),
        packing.pack(empty, json, 1), token_files.read_documents(token_files.write_token_files(empty, json, 1)),
        warc.read_archives(warc.archive_pages(pages)), neighbours.nearest(vectors, F.lit(True)),
        toxicity.toxic_documents(empty, labels, ["quality", "toxic"]),
    ):
        assert result.collect() == []


def test_words_are_those_between_ascii_spaces(documents, texts):
    sizes = {r.id: r.size for r in mixing.mix(documents, [1.0]).collect()}
    assert sizes == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
