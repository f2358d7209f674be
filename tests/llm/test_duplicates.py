"""Exact and near duplicates against brute force, over odd rows."""

import hashlib
import math
import re

import numpy as np
import xxhash

from barflow.llm.components import connected_components
from barflow.llm.embedding_dedup import cell_keys, find_near_vectors, lattice_plan
from barflow.llm.exact_dedup import drop_copies, find_copies
from barflow.llm.simhash_dedup import drop_near_copies, find_near_copies, near_links

ID = lambda i: (i is None, i or 0)


def components(n, near):
    """Each index's smallest reachable index, by repeated minima."""
    label = list(range(n))
    while True:
        after = [min(label[j] for j in range(n) if j == i or near(i, j)) for i in range(n)]
        if after == label:
            return label
        label = after


def test_exact_copies_match_grouping(docs, no_docs):
    for heavy_share in (0.001, 0.4):  # all groups by broadcast, or most by shuffle
        groups = {}
        for r in docs.collect():
            text = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
            groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(r)
        want = []
        for digest, rows in groups.items():
            best = min(rows, key=lambda r: (-len(r.text or ""), ID(r.doc_id)))
            want += [(r.doc_id, best.doc_id, len(rows), r.doc_id == best.doc_id, digest) for r in rows]
        got = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in find_copies(docs, heavy_share).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} >= {"One two", "no id here", "o n\te"} and find_copies(no_docs).count() == 0
    assert kept.count() == len(groups) and drop_copies(no_docs).count() == 0


def test_fingerprints_and_groups_match_definition(docs, no_docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = find_near_copies(docs, 3, 2).collect()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    ids = sorted(texts)
    prints = [fingerprint(texts[i]) for i in ids]
    assert [by_id[i].fingerprint % 2 ** 64 for i in ids] == prints and len(rows) == docs.count()
    want = components(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert [by_id[i].component_id for i in ids] == [ids[c] for c in want]
    assert drop_near_copies(docs).columns == docs.columns and find_near_copies(no_docs).count() == 0
    assert drop_near_copies(docs).count() == len({r.component_id for r in rows}) and drop_near_copies(no_docs).count() == 0
    left = {r.doc_id for r in drop_near_copies(docs).collect()}
    assert left == {r.component_id for r in rows}


def test_bit_sliced_links_match_pairwise_distances():
    random = np.random.default_rng(5)
    for max_bits in (1, 2, 3):
        buckets = []
        for size in (2, 63, 64, 65, 300):
            flips = random.integers(0, 12, (size, 3), dtype=np.uint64)
            values = np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1) ^ np.uint64(random.integers(1 << 63))
            buckets.append(np.unique(values).view(np.int64))
        a, b = near_links(buckets, max_bits)
        joined = set(zip(a.tolist(), b.tolist()))
        for bucket in buckets:
            unsigned = bucket.view(np.uint64)
            near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= max_bits
            place = {v: i for i, v in enumerate(bucket.tolist())}
            own = [(place[x], place[y]) for x, y in joined if x in place and y in place]
            links = np.zeros_like(near)
            links[tuple(np.array(own, int).reshape(-1, 2).T)] = True
            assert components(len(bucket), lambda i, j: near[i, j]) == components(len(bucket), lambda i, j: links[i, j] | links[j, i])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (500, 501), (501, 500)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 20)} | {501: 500}


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 24))
    vectors = [c + random.normal(scale=0.02 * np.linalg.norm(c) / 5, size=24) for c in centres for _ in range(5)]
    rows = [(i, [float(x) for x in v], i % 5 // 3, "x") for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [nan] * 24, [inf] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(1100, rows[0][1], None, "x"), (1101, rows[0][1], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, keys string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in find_near_vectors(table).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l, _ in rows if i < 1000 or i == 1101]
    near = lambda a, b: a != b and good[a][2] == good[b][2] and good[a][1] @ good[b][1] >= 0.98
    links = [sum(near(a, b) for b in range(len(good))) for a in range(len(good))]
    assert all(got[i][0] <= n for (i, _, _), n in zip(good, links))
    assert sum(got[i][0] for i, _, _ in good) >= 0.95 * sum(links) > 100
    assert all(got[i] == (0, i) for i in [*range(1000, 1007), 1100]) and len(got) == len(rows)
    assert find_near_vectors(table.limit(0)).count() == 0


def test_vectors_meet_no_more_others_in_larger_tables():
    random = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one = unit(random.normal(size=(4000, 64)))
    aside = random.normal(size=one.shape)
    other = 0.98 * one + math.sqrt(1 - 0.98 ** 2) * unit(aside - (aside * one).sum(1, keepdims=True) * one)
    for size in (1_000, 100_000, 1_000_000, 100_000_000):
        points, tables, width = lattice_plan(size, 0.98)
        keys, near = cell_keys(one, points, tables, width), cell_keys(other, points, tables, width)
        found = np.mean([bool(set(a) & set(b)) for a, b in zip(keys.tolist(), near.tolist())])
        _, crowd = np.unique(keys, return_counts=True)
        met = (crowd * (crowd - 1.0)).sum() / len(one) * size / len(one)
        assert found >= 0.95 and met <= 40, (size, found, met)
