"""Clusters against a plain version that measures every distance in every round."""

import hashlib

import numpy as np
import pytest

from strata.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string"


def plain(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict:
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    vectors = np.array([[int(np.floor(64 * float(np.float32(x)))) for x in v] for _, v in rows], np.int64)
    centres = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        cluster = distances.argmin(1)
        if turn < rounds:
            for k in range(len(centres)):
                if (cluster == k).any():
                    centres[k] = vectors[cluster == k].sum(0) // (cluster == k).sum()
    own = distances.min(1)
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return {i: (k, d, int(own[cluster == k].sum()), int(own.sum()), name[k]) for (i, _), k, d in zip(rows, cluster.tolist(), own.tolist(), strict=True)}


@pytest.mark.parametrize("n, spread", [(400, 0.05), (300, 3.0), (9, 1.0), (1, 1.0)])
def test_clusters_equal_those_of_all_distances(spark, n, spread):
    rng = np.random.default_rng(n)
    middle = rng.normal(size=(5, 64))
    rows = [(k, (middle[k % 5] + spread * rng.normal(size=64)).tolist()) for k in range(n)]
    rows += [(n + k, rows[0][1]) for k in range(n // 4)]  # copies, and so ties
    odd = [(9001, None), (9002, []), (9003, [0.0] * 63), (9004, [None] + [0.0] * 63), (9005, [float("nan")] * 64), (9006, [float("-inf")] * 64)]
    docs = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], SCHEMA).repartition(3)
    assert {r[0]: tuple(r)[1:] for r in centroids.cluster_vectors(docs).collect()} == plain(rows, 16, 3)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, [float(k)] * 64) for k, i in enumerate([None, None, 1, 1, 2])], "vec_id long, embedding array<float>")
    assert sorted(r.vec_id or 0 for r in centroids.cluster_vectors(docs, clusters=2).collect()) == [0, 0, 1, 1, 2]
    assert not centroids.cluster_vectors(docs.limit(0)).count()


def test_loosened_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(5)
    tighter = 0
    for _ in range(200):
        old = rng.normal(size=(4, 3)) * 5
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.1, 1, 4])
        radii = rng.random(4) * 4
        widened, drift = centroids.loosening(old, new, radii), np.linalg.norm(new - old, axis=1)
        for own in range(4):
            way = rng.normal(size=(300, 3))
            points = old[own] + way / np.linalg.norm(way, axis=1, keepdims=True) * radii[own] * rng.random((300, 1)) ** 0.2
            closer = max((np.linalg.norm(points - old[k], axis=1) - np.linalg.norm(points - new[k], axis=1)).max() for k in range(4) if k != own)
            most = max(drift[k] for k in range(4) if k != own)
            assert closer <= widened[own] + 1e-9 and widened[own] <= most + 1e-9
            tighter += widened[own] < 0.9 * most
    assert tighter > 200


def test_most_vectors_are_not_compared_again():
    rng = np.random.default_rng(6)
    centres = np.arange(8)[:, None] * np.full((1, 64), 100)
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-9, 9, (400, 64))
    state = np.zeros(400, np.int32), np.full(400, np.inf), np.zeros(400)
    assert centroids.assign(vectors, *state, centroids.Step(centres, np.zeros(8), np.zeros(8))) == 400
    moved = centres + 2
    radii = np.array([state[1][state[0] == k].max() for k in range(8)])
    step = centroids.Step(moved, np.linalg.norm(moved - centres, axis=1), centroids.loosening(centres, moved, radii))
    assert centroids.assign(vectors, *state, step) == 0 and (state[0] == np.repeat(np.arange(8), 50)).all()
