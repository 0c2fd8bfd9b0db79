"""Similar vectors, vector codes and the filter audit against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import filter_audit, lattice, similar_vectors, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def near(rng, center, cosine, n):
    """Unit vectors at about this cosine from a center."""
    noise = rng.normal(size=(n, len(center)))
    noise -= (noise @ center)[:, None] * center
    noise /= np.linalg.norm(noise, axis=1)[:, None]
    return cosine * center + (1 - cosine**2) ** 0.5 * noise


def connected(linked):
    """The least index that each row is connected with."""
    least = np.arange(len(linked))
    while True:
        found = np.where(linked, least, len(linked)).min(1)
        if (found == least).all():
            return least
        least = found


@pytest.fixture(scope="module")
def vectors(spark):
    """A large group around one center, pairs, copies, chains of scaled vectors, and vectors that cannot be compared."""
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(60, 16))
    centers /= np.linalg.norm(centers, axis=1)[:, None]
    rows = [*near(rng, centers[0], 0.985, 150), *centers[1:]]
    rows += [3 * v for c in centers[1:20] for v in near(rng, c, 0.97, 2)]
    rows += [centers[0]] * 40
    rows = [np.float32(r).tolist() for r in rows]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, rows[0][:15], [1e30] + [0.0] * 15]
    return spark.createDataFrame([(i, v, i % 3 or None) for i, v in enumerate(rows + odd)], VECTORS).repartition(5)


def test_similar_vectors_equal_all_comparisons(spark, vectors, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 20)
    rows = sorted(vectors.collect())
    wide = np.zeros((len(rows), 16))
    for i, row in enumerate(rows):
        v = np.array(row.embedding or [0.0], float)
        if len(v) == 16 and np.isfinite(v).all() and v.any():
            wide[i] = v / np.linalg.norm(v)
    linked = wide @ wide.T >= 0.95
    np.fill_diagonal(linked, True)
    found = similar_vectors.similar_vectors(vectors.withColumn("node", F.lit(1)), 0.95).collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in found}
    expected = {i: (int(linked[i].sum()) - 1, int(least)) for i, least in enumerate(connected(linked))}
    assert len(found) == len(rows)
    missed = sum(expected[i][0] - found[i][0] for i in found)
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert missed <= 0.01 * sum(n for n, _ in expected.values())
    assert {i: c for i, (_, c) in found.items()} == {i: c for i, (_, c) in expected.items()}


def test_similar_vectors_without_unique_keys(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, a), (1, a), (1, b), (None, b), (None, None), (2, [0.99, 0.01])]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter(found) == Counter([(1, 2, 1), (1, 2, 1), (1, 1, 1), (None, 1, 1), (None, 0, None), (2, 2, 1)])
    assert similar_vectors.similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(2).uniform(-3, 3, (200, 8))
    near_points, _, _ = lattice.lattice_points(points)
    # A point is nearest when no step to a neighbour comes closer; the steps are the 240 shortest vectors.
    whole = [np.eye(8)[i] * s + np.eye(8)[j] * t for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    half = [np.array(s) / 2 for s in np.ndindex(*[2] * 8) for s in [[1 - 2 * x for x in s]] if sum(s) % 4 == 0]
    steps = np.array(whole + half)
    assert len(steps) == 240
    off = points - near_points
    assert (((off[:, None] - steps) ** 2).sum(2).min(1) >= (off**2).sum(1) - 1e-9).all()


def test_tables_find_similar_vectors():
    for rows in (100, 10**6, 10**9):
        tables = lattice.tables_for(rows, 0.95)
        assert (1 - lattice.shared_cell_rate(0.95, tables.points)) ** tables.tables <= 0.05
        assert rows * lattice.shared_cell_rate(0.0, 1) ** tables.points <= 1


def plain_codes(rows):
    """Codes, errors and all codebook numbers, by comparing every part with every entry."""
    codes, errors, numbers = [""] * len(rows), [0] * len(rows), []
    for part in np.split(np.floor(np.array(rows, float) * 1024).astype(int), 4, axis=1):
        book = part[:256].copy()
        for last in (False, False, False, False, True):
            distance = ((part[:, None] - book) ** 2).sum(2)
            best = distance.argmin(1)
            if not last:
                for entry in set(best):
                    book[entry] = part[best == entry].sum(0) // (best == entry).sum()
        codes = [c + f"{b:02x}" for c, b in zip(codes, best, strict=True)]
        errors = [e + int(d) for e, d in zip(errors, distance.min(1), strict=True)]
        numbers += book.ravel().tolist()
    return codes, errors, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("n", [900, 30])
def test_vector_codes_equal_the_plain_version(spark, n):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(size=(n, 8)) / 5)
    vectors[n // 2 :: 3] = vectors[1]
    rows = [(i, v.tolist(), i % 4 or None) for i, v in enumerate(vectors)]
    unusable = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows + unusable, VECTORS).repartition(3)).collect()
    codes, errors, digest = plain_codes(vectors)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += error
    assert sorted(found) == [(i, codes[i], errors[i], by_label[label], digest) for i, _, label in rows]


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1)], VECTORS)).count() == 0
    rows = [(1, [], 1), (1, [1e35, 0.5], 1), (None, [1.0, -1.0, 2.0, 3.0, 4.0], None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(r.error for r in found) == [0, 0, 0]


def plain_audit(docs, good, toxic):
    """Applies the filters one after the other to the documents themselves."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, part in docs:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": first[text] < i,
        }
        parts[part or ""].append((fails, i in good, i in toxic))
    rows = {}
    for part, members in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[0][name]]
                left = [m for m in left if not m[0][name]]
                failing = [m for m in members if m[0][name]]
                only = sum(sum(m[0].values()) == 1 for m in failing)
                lost = sum(m[1] for m in gone), sum(m[2] for m in gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), only, *lost]
                total[name] += len(gone)
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_filter_audit_equals_filtering_step_by_step(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(300)] + ["LOUD", "Ä", "a#b", "100%"])
    texts = [" ".join(rng.choice(words[: rng.choice([20, 300, 302, 304])], rng.integers(30, 90))) for _ in range(80)]
    texts += [None, "", " ", "x " * 50_000]
    docs = [(int(i), texts[rng.integers(len(texts))], [None, "", "web", "books"][i % 4]) for i in rng.permutation(300)]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 300, 3)] + [(3, 1, 1), (None, 1, 1)]
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("fails", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_filters(table, marks).collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == plain_audit(docs, good, toxic)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_filter_audit_of_rows_without_unique_keys(spark):
    rows = [(1, "a", "web"), (1, "a", "web"), (None, "a", "web"), (2, "a", "web")]
    found = filter_audit.audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    )
    first = found.filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 1)
