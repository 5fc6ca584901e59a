"""Vector codes, whitening and text quality against brute force and held-out labels, on rows that the tests make up."""

import hashlib
import random

import numpy as np
import pytest

from ledgerflow.llm import codes, quality, whitening

VECTORS = "vec_id long, embedding array<float>, label int, code string, deviation int"


def made_up_vectors(count, length, seed=1):
    rng = np.random.default_rng(seed)
    m = (rng.normal(size=(count, length)) * np.linspace(0.6, 0.1, length)).astype(np.float32)
    m[5:9] = m[4]
    return m


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with ties and repeated rows, and odd ones that are left out; columns with names that the operators use."""
    m = made_up_vectors(300, 40)
    rows = [(i, v.tolist(), i % 3 or None, "own", 7) for i, v in enumerate(m)]
    rows += [(3, m[3].tolist(), None, "own", 7), (None, m[4].tolist(), 2, None, None)]
    odd = [None, [], [1.0, None] + [0.0] * 38, [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(900 + i, v, 1, None, None) for i, v in enumerate(odd)], VECTORS)


def nearest_by_force(x, books, width):
    parts = x.reshape(len(x), len(books), width)
    away = np.stack([((parts[:, i, None] - b[None]) ** 2).sum(2) for i, b in enumerate(books)], axis=1)
    return parts, away.argmin(2), away.min(2)


def test_codes_equal_brute_force(spark, vectors):
    kept = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 40 and None not in r.embedding
            and np.isfinite(r.embedding).all()]
    x = np.floor(4096 * np.array([r.embedding for r in kept], np.float64)).astype(np.int64)
    first = sorted(range(len(kept)), key=lambda i: (kept[i].vec_id is None, kept[i].vec_id, kept[i].embedding))[:16]
    books = x[first].reshape(16, 8, 5).transpose(1, 0, 2).copy()
    for _ in range(6):
        parts, at, _ = nearest_by_force(x, books, 5)
        for p in range(8):
            for e in range(16):
                if (at[:, p] == e).any():
                    books[p, e] = parts[at[:, p] == e, p].sum(0) // (at[:, p] == e).sum()
    _, at, away = nearest_by_force(x, books, 5)
    trained = codes.train_codebooks(vectors, 40)
    assert np.array_equal(trained, books)
    got = codes.with_codes(vectors, trained, 40).collect()
    want = sorted((str(r.vec_id), a.tolist(), int(e)) for r, a, e in zip(kept, at, away.sum(1)))
    assert sorted((str(r.vec_id), r.code, r.error) for r in got) == want
    assert codes.codebook_text(books, 40) == ",".join(map(str, books.ravel()))


def test_slices_find_the_nearest_entry_from_any_radius():
    rng = np.random.default_rng(2)
    for spread in (3, 50, 10**6):
        entries = rng.integers(-spread, spread, (int(rng.integers(1, 65)), 4))
        parts = rng.integers(-3 * spread, 3 * spread, (400, 4))
        away = ((parts[:, None] - entries[None]) ** 2).sum(2)
        for radius in (1, spread, 10 * spread):
            index = codes.Codebook(entries)
            index.radius = radius
            chosen, distance = index.nearest(parts)
            assert np.array_equal(chosen, away.argmin(1)) and np.array_equal(distance, away.min(1))


def test_codes_of_stored_tables(spark, vectors, tmp_path):
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(got) == 302 and all(len(r.code) == 16 for r in got)
    assert len({r.label_error for r in got}) == 3 and sum({r.label_error for r in got}) == sum(r.error for r in got)
    books = codes.train_codebooks(vectors, 40)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(codes.codebook_text(books, 40).encode()).hexdigest()}


def test_few_vectors_uneven_parts_and_empty_tables(spark, vectors, tmp_path):
    few = spark.createDataFrame([(i, [float(i), 2.0, 3.0], 1, None, None) for i in range(5)], VECTORS)
    books = codes.train_codebooks(few, 3)
    assert books.shape == (8, 5, 1) and [r.error for r in codes.with_codes(few, books, 3).collect()] == [0] * 5
    none = vectors.limit(0)
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.embedding_codes(spark, str(tmp_path)).count() == 0
    assert whitening.whitened_vectors(none).count() == 0
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(4)], "vec_id long, embedding array<double>")
    assert whitening.whitened_vectors(same).count() == 0


def test_whitening_equals_a_direct_solution(vectors):
    kept = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 40 and None not in r.embedding
            and np.isfinite(r.embedding).all()]
    x = np.floor(64 * np.array([r.embedding for r in kept], np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    got = whitening.whitened_vectors(vectors, 10).collect()
    assert len(got) == 10 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-10
    assert {r.component: r.explained for r in got} == pytest.approx({i + 1: values[i] / values.sum() for i in range(10)}, rel=1e-10)
    want = np.abs(centred @ components[:, :10] / np.sqrt(values[:10]))
    by_id = {(r.vec_id, r.component): r for r in got}
    for i, r in enumerate(kept):
        for c in range(10):
            row = by_id[r.vec_id, c + 1]
            assert abs(row.whitened) == pytest.approx(want[i, c], abs=1e-8)
            assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


@pytest.mark.parametrize("spectrum", [np.linspace(1.01, 1, 90), np.r_[1e6, 1e3, np.linspace(2, 1, 88)],
                                      np.r_[np.ones(60), np.zeros(30)], np.r_[3.0, 2.0, np.zeros(88)]])
def test_components_of_flat_steep_and_deficient_spectra(spectrum):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(90, 90)))[0]
    matrix = basis * spectrum @ basis.T
    values, components = whitening.principal_components(lambda q: matrix @ q, 90, 32)
    count = min(32, int((spectrum > 0).sum()))
    assert values == pytest.approx(spectrum[:count], rel=1e-9)
    assert np.abs(matrix @ components - components * values).max() < 1e-12 * spectrum[0]


def test_squared_lengths_beyond_a_long_are_exact():
    v = np.array([[2**40, -(2**41)], [3, 4]])
    assert [int(d) for d in whitening._squared_length(v)] == [2**80 + 2**82, 25]


def test_quality_on_held_out_documents(spark):
    """Good and bad texts made up for this test: the bad ones shout, end words in symbols, or repeat one word."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "re", "ti", "on", "lu", "sk"]) for _ in range(rng.randint(1, 4)))
    spoil = [lambda w: w.upper() + "!!", lambda w: w + rng.choice(["***", "$$$"]), lambda w: "again"]
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randint(30, 200))]
        good = int(i % 4 != 0)
        change = rng.choice(spoil)
        rows.append(("A line that all have.\n" + " ".join(words if good else map(change, words)), good, 1))
    labelled = spark.createDataFrame(rows[:600], "text string, good int, evidence int")
    fresh = spark.createDataFrame([*rows[600:], (None, 1, 1), ("", 1, 1)], "text string, good int, evidence int")
    got = quality.with_quality(fresh, labelled).collect()
    assert len(got) == 302 and all(0 <= r.quality_score <= 1 and r.evidence == 1 for r in got)
    right = [(r.quality_score >= quality.GOOD_SCORE) == bool(r.good) for r in got if r.text]
    assert np.mean(right) > 0.97
    assert {r.quality_score for r in quality.with_quality(fresh, labelled.limit(0)).collect()} == {0.0}
    assert {r.quality_score for r in quality.with_quality(fresh, labelled.where("good = 1")).collect()} == {1.0}
    assert quality.with_quality(fresh.limit(0), labelled.limit(8)).count() == 0
