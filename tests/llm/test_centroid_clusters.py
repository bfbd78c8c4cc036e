"""Clusters against a plain computation with Python integers."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.centroid_clusters import centroid_clusters, cluster_report

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def expected(rows, clusters=40, rounds=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(usable, key=key)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in usable:
            members.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c
                     for k, c in enumerate(centroids)]
    out = [(i, *reversed(near(v))) for i, v in usable]
    inertia = {k: sum(d for _, c, d in out if c == k) for _, k, _ in out}
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(k)) for i, k, d in out)


def made_up_rows(count):
    """Vectors of halves and quarters as floats hold them exactly, with repeats and unusable ones."""
    random.seed(count)
    vectors = [[random.randint(-300, 300) / 512 for _ in range(64)] for _ in range(count)]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + vectors[:count // 4])]
    odd = [None, [], vectors[0][:63], vectors[0] + [0.0], [None] + vectors[0][1:], [math.nan] + vectors[0][1:],
           [math.inf] + vectors[0][1:]]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("count", [300, 20])
def test_report_equals_a_plain_computation(spark, count):
    rows = made_up_rows(count)
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, cluster_report(table).collect())) == expected(rows)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, None), (2, [1.0], None)], SCHEMA)
    assert cluster_report(table).count() == 0
    assert cluster_report(table.limit(0)).count() == 0


def test_missing_ids_and_repeated_rows_stay(spark):
    table = spark.createDataFrame([(1, [0.5] * 64, None)] * 3 + [(None, [0.5] * 64, None)], SCHEMA)
    assigned, centroids = centroid_clusters(table, clusters=2)
    assert [r.cluster for r in assigned.collect()] == [0] * 4 and len(centroids) == 2


def test_components_too_large_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30] * 64, None)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        centroid_clusters(table.select("vec_id", F.col("embedding")))
