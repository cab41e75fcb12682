"""Vector compression, against a plain version that measures every distance in every round."""

import numpy as np
import pytest

from margincraft.llm.vector_codes import Codebooks, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, error string, row string"


def _plain(vectors, rounds=4):
    """Codes, errors and codebooks of whole-number vectors in order of their ids."""
    parts = vectors.reshape(len(vectors), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()

    def assign():
        distances = [((parts[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(4)]
        return np.stack([d.argmin(axis=1) for d in distances], 1), sum(d.min(axis=1) for d in distances)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(4):
            for entry in np.unique(codes[:, p]):
                own = parts[codes[:, p] == entry, p]
                books[p, entry] = own.sum(axis=0) // len(own)
    return *assign(), books


@pytest.mark.parametrize("n", [3, 900])
def test_codes_equal_a_full_search(spark, n):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 8)) * 0.2).astype(np.float32)
    vectors[n // 2 :] = vectors[: n - n // 2]  # repeated vectors tie
    rows = [(i, v.tolist(), 1, "own", "own") for i, v in enumerate(vectors)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = sorted(coded.collect())
    codes, errors, plain = _plain(np.floor(vectors.astype(float) * 1024).astype(np.int64))
    assert [(r.vec_id, r.codes, r.error) for r in found] == [(i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))]
    assert (books.entries == plain).all() and found[0].row == "own"


def test_unusable_vectors_are_left_out(spark):
    good = [0.5, -0.5, 0.25, 0.125]
    odd = [None, [], [1.0, None, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0], [float("-inf")] * 4, [1.0] * 3, [1.0] * 8]
    rows = [(i, v, None, "", None) for i, v in enumerate([good, *odd, good])] + [(None, good, 3, None, ""), (0, good, None, "", None)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == [(False, 0), (False, 0), (False, 8), (True, 0)]
    assert {(tuple(r.codes), r.error) for r in found} == {((0, 0, 0, 0), 0)}
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_bounds_spare_measurements_and_change_nothing():
    rng = np.random.default_rng(1)
    parts = np.round(rng.normal(size=(3000, 6)) * 300)
    books = Codebooks((parts[None, :64].astype(np.int64),))
    codes, bounds, stamps = np.zeros(3000, int), np.zeros((3000, 4), int), np.zeros((3000, 4), int)
    for step in range(6):
        best = nearest_entries(parts, books.entries[0].astype(float), books.displacements()[:, 0], codes, bounds, stamps)
        distances = ((parts[:, None] - books.entries[0][None]) ** 2).sum(axis=2)
        assert (codes == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
        books = books.after(books.entries + rng.integers(-9, 9, books.entries.shape))
    assert (stamps == step).mean() < 0.8
