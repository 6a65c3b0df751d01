"""Near copies, vectors and fingerprints against comparisons of all pairs; the rows are made up."""

import random
from math import ceil, comb

import numpy as np

from easel.llm.fingerprints import near_fingerprints, simhash
from easel.llm.near_copies import LEAST_DEPTH, SKETCH_SLACK, TREES, VALUES, near_copies, rarest_shingles, without_near_copies
from easel.llm.near_vectors import cells_in_reach, near_vectors


def components(ids, linked):
    group = {k: k for k in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    base = rng.choices(words, k=120)
    rows = [(k, " ".join(rng.choices(words, k=40))) for k in range(1, 20)]
    for k in range(20, 80):  # edits of one original, close to it but less so to each other
        copy = list(base)
        for at in rng.sample(range(120), 2):
            copy[at] = f"new{k}"
        rows.append((k, " ".join(copy)))
    rows += [(0, " ".join(base).upper()), (90, ""), (91, None), (92, "one two"), (93, "One  Two"), (None, "one two")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    sets = {}
    for k, text in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
    ids = [k for k, _ in rows if k is not None]
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = components(ids, linked)
    got = near_copies(docs, words=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {k: (len(sets[k]), group[k]) for k in ids}
    kept = without_near_copies(docs, words=3, threshold=0.85)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values())) + 1


def test_near_copies_in_families_just_under_the_threshold(spark):
    rows = []
    for k in range(600):  # strangers have 168 of 200 shingles in common, the two of a pair 170 of 198
        pair = [f"pair{k // 2}-{i}" for i in range(2)]
        rows.append((k, " ".join([f"w{i}" for i in range(170)] + pair + [f"own{k}-{i}" for i in range(14)])))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (text.split() for _, text in rows)]
    assert len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.85 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for part in (1024, 100):
        got = near_copies(docs, words=3, threshold=0.85, part_members=part).collect()
        assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(600)}


def test_pages_of_one_template_with_enough_own_text_never_meet(spark):
    template = list(range(80))
    rows = [(k, template + [1000 * k + i for i in range(25)]) for k in range(1, 40)]
    rows += [(50, template + [7, 8, 9]), (51, template + [-1]), (52, [5])]
    sets = {k: set(s) for k, s in rows}
    found = rarest_shingles(spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "doc_id long, shingles array<long>"), 0.8)
    own = {k: {r.shingle for r in found.collect() if r.doc_id == k} for k in sets}
    assert not any(own[k] for k in range(1, 40))
    similar = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert similar == [(50, 51)] and own[50] & own[51]


def test_sketches_drop_far_fewer_links_than_the_trees():
    for p in (0.8, 0.85):
        least = ceil((p - SKETCH_SLACK) * VALUES)
        dropped = sum(comb(VALUES, k) * p**k * (1 - p) ** (VALUES - k) for k in range(least))
        assert dropped < (1 - p**LEAST_DEPTH) ** TREES / 10


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.standard_normal(16).tolist(), k % 2) for k in range(60)]
    rows += [(100 + k, (np.array(rows[k][1]) * 3 + rng.standard_normal(16) * 0.25).tolist(), k % 2) for k in range(40)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [1.0, None], 0)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, copies string")
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if k < 201}
    label = {k: label for k, _, label in rows}
    linked = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and usable[a] @ usable[b] >= 0.98]
    assert linked
    group = components([r[0] for r in rows], linked)
    expected = {k: (sum(k in pair for pair in linked), group[k]) for k in group}
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()} == expected
    in_parts = near_vectors(vectors, part_vectors=3)
    assert {r.vec_id: (r.n_links, r.component_id) for r in in_parts.collect()} == expected


def test_near_vectors_in_several_blocks(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((150, 50))
    near = [v * scale + rng.standard_normal(50) * scale * noise for v in base[:60] for scale, noise in ((3, 0.1), (7, 0.19), (5, 0))]
    x = np.vstack([base, near])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & ~np.eye(len(x), dtype=bool)
    assert 60 < links.sum() / 2 < 360
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    for part in (8192, 5):
        assert {r.vec_id: r.n_links for r in near_vectors(vectors, part_vectors=part).collect()} == dict(enumerate(links.sum(axis=1).tolist()))


def test_cells_in_reach_hold_all_near_points():
    rng = np.random.default_rng(8)
    x, pivots = rng.standard_normal((2000, 5)), rng.standard_normal((30, 5))
    pivots[7] = pivots[3]
    home, near = cells_in_reach(x, pivots, 0.8)
    close = ((x[:, None] - x[None, :]) ** 2).sum(axis=2) <= 0.64
    a, b = np.nonzero(close)
    assert near[a, home[b]].all() and near.mean() < 0.6


def test_fingerprints(spark):
    texts = ["a b c d e", "a b c d e", "a  b\nc d e ", "x y", "", None]
    found = simhash(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    values = [r.fingerprint for r in found.orderBy("doc_id").collect()]
    assert len(set(values[:3])) == 1 and values[3] not in (0, values[0]) and values[4] == values[5] == 0
    rng = random.Random(1)
    some = [rng.getrandbits(63) for _ in range(40)]
    some += [v ^ sum(1 << b for b in rng.sample(range(63), k % 6)) for k, v in enumerate(some)]
    pairs = near_fingerprints(spark.createDataFrame([(v,) for v in some], "fingerprint long"), 3)
    expected = {(a, b) for a in some for b in some if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in pairs.collect()} == expected
