import math
import random

import pytest
from pyspark.sql.functions import col

from sitesift.llm.hard_negatives import mine_hard_negatives
from tests.helpers import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(
    rows, every, n_positives=5, n_negatives=10, percents=(30, 90)
):
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                point = label, [math.floor(256 * x) for x in vector]
                if sum(x * x for x in point[1]) < 2**62:
                    points[vec_id] = min(point, points.get(vec_id, point))
    triplets = []
    for anchor, (anchor_label, vector) in points.items():
        if anchor % every:
            continue
        scored = [
            (sum(map(int.__mul__, vector, v)), n, label)
            for n, (label, v) in points.items()
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, n) for s, n, label in scored if label == anchor_label and n != anchor
        ]
        for positive_score, positive in positives[:n_positives]:
            low, high = (percent * positive_score for percent in percents)
            negatives = [
                (n, s)
                for s, n, label in scored
                if label != anchor_label and low <= 100 * s <= high
            ]
            ranked = enumerate(negatives[:n_negatives], 1)
            triplets += [
                (anchor, positive, rank, n, positive_score, s)
                for rank, (n, s) in ranked
            ]
    return triplets


def run_mining(spark, rows, every, **options):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    vectors = vectors.selectExpr(
        "*", "1 vector", "2 is_anchor", "3 score", "4 tile", "5 `a.b`"
    )
    return mine_hard_negatives(vectors, col("vec_id") % every == 0, **options)


def generate_clusters(n_rows, spread, seed=1):
    rng = random.Random(seed)
    centroids = [[rng.gauss(0, spread) for _ in range(8)] for _ in range(4)]
    return [
        (n, [rng.gauss(x, spread) for x in centroids[n % 4]], (n + (n % 7 == 0)) % 4)
        for n in range(n_rows)
    ]


@pytest.mark.parametrize(
    "spread", [0.2, 40.0, 4e5], ids=["small", "large", "beyond doubles"]
)
def test_tiled_mining_matches_brute_force(spark, spread):
    rows = generate_clusters(400, spread)
    expected = brute_force_hard_negatives(rows, every=5)
    assert len(expected) > 3_000
    result = run_mining(spark, rows, every=5, block_values=1_500)
    assert_same_rows(result, expected)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3


def test_handles_ties_duplicates_and_boundary_scores(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-2, 3) / 256 for _ in range(3)], n % 9)
        for n in range(-60, 200)
    ]
    rows += [(n, [2 / 256] * 3, n % 2) for n in range(200, 400)]
    expected = brute_force_hard_negatives(
        rows, 4, n_positives=40, n_negatives=3, percents=(90, 100)
    )
    assert {0, 0.9, 1} <= {row[5] / row[4] if row[4] else 0 for row in expected}
    options = {"n_positives": 40, "n_negatives": 3, "window": (0.9, 1)}
    assert_same_rows(run_mining(spark, rows, 4, **options), expected)


def test_handles_edge_case_rows(spark):
    rows = generate_clusters(60, 0.2)
    vector = rows[0][1]
    rows += [
        *[rows[1]] * 50,
        (2, vector, 0),
        (None, vector, 0),
        (100, None, 0),
        (102, vector, None),
        (104, [*vector, None], 0),
        *(
            (106 + n, [x, *vector], 0)
            for n, x in enumerate([math.nan, math.inf, -math.inf, 1e300])
        ),
        (110, [], 0),
        (112, vector[:5], 1),
        (114, vector + [0.5] * 5_000, 0),
        (116, vector, 77),
    ]
    assert_same_rows(
        run_mining(spark, rows, every=2), brute_force_hard_negatives(rows, every=2)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0), (3, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]],
    ids=["empty", "no anchor", "one label"],
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert run_mining(spark, rows, every=2).isEmpty()


def test_rejects_reversed_window(spark):
    with pytest.raises(ValueError, match="window"):
        run_mining(spark, [], 1, window=(0.9, 0.3))
