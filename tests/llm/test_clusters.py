"""Clusters of vectors against a plain version with Python's whole numbers."""

import hashlib
import math
import random

from quorum.llm import clusters


def plain_clusters(rows, size, rounds, dimensions):
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda p: (hashlib.sha256(f"3:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1])
    centroids = [v for _, v in sorted(points, key=name)[:size]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (distance(v, centroids[j]), j))
    for _ in range(rounds):
        own = [[v for _, v in points if nearest(v) == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in points]
    inertia = {j: sum(d for _, k, d in found if k == j) for j in range(len(centroids))}
    return [(i, j, d, inertia[j], sum(inertia.values()), centroids[j]) for i, j, d in found]


def test_clusters_equal_a_plain_version(spark, sorted_rows):
    deal = random.Random(5)
    rows = [(i, [deal.choice([-0.5, 0.0, 0.25]) + deal.choice([0.0, 0.001, deal.random()]) for _ in range(6)]) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(60)] + [rows[7], rows[7], (None, rows[8][1]), (None, rows[9][1])]  # copies, repeated rows and missing ids
    rows += [(300, None), (301, [0.5] * 5), (302, [0.5] * 5 + [None]), (303, [math.nan] * 6), (304, [math.inf] + [0.0] * 5), (305, [])]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int, vector int").repartition(4)
    for size in (1, 5):
        found = clusters.cluster_vectors(table, clusters=size, rounds=4, dimensions=6).collect()
        assert sorted_rows(found) == sorted_rows(plain_clusters(rows, size, 4, 6))


def test_ties_go_to_the_smaller_number():
    import numpy as np

    planes = clusters.Bisectors(np.array([[0, 0], [4, 0], [4, 0], [0, 4]]))
    assert planes.nearest(np.array([[2, 0], [2, 2], [3, 0], [0, 2], [1, 3]])).tolist() == [0, 0, 1, 0, 3]


def test_few_and_no_vectors(spark, sorted_rows):
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert {(r.distance, r.inertia) for r in clusters.cluster_vectors(few).collect()} == {(0, 0)}
    assert clusters.cluster_vectors(few.limit(0)).count() == 0
