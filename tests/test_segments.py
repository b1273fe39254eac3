"""Customer segments hold together and lose nobody."""

from __future__ import annotations

from math import log

import numpy as np

from storeledger.plans import jobs, segments

MEASURES = "customerid long, order_count long, mean_cart_value double"


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    """Squared distances of points to the mean point of their label."""
    return sum(((points[labels == x] - points[labels == x].mean(axis=0)) ** 2).sum() for x in np.unique(labels))


def test_clear_groups_are_found(spark):
    rows = [(100 * g + i, orders, value + i % 3) for g, (orders, value) in enumerate([(1, 10.0), (1, 900.0), (50, 10.0)]) for i in range(20)]
    found = segments.segment_customers(spark.createDataFrame(rows, MEASURES), k=3).collect()
    groups = {(r.customerid // 100, r.segment) for r in found}
    assert len(found) == 60 and len(groups) == 3 and {s for _, s in groups} == {1, 2, 3}


def test_few_customers(spark):
    assert segments.segment_customers(spark.createDataFrame([], MEASURES)).count() == 0
    same = segments.segment_customers(spark.createDataFrame([(1, 2, 5.0), (2, 2, 5.0)], MEASURES), k=5).collect()
    assert len(same) == 2 and same[0].segment == same[1].segment


def test_segments_of_the_source_tables(spark, small_dir):
    found = jobs.customer_segments(spark, small_dir, k=5).collect()
    assert len({r.customerid for r in found}) == len(found) > 50
    points = np.array([(log(r.order_count), r.mean_cart_value) for r in found])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best = np.inf
    for seed in range(40):  # plain k-means from many starts
        rng = np.random.default_rng(seed)
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[labels == j].mean(axis=0) if (labels == j).any() else centres[j] for j in range(5)])
        best = min(best, spread(points, labels))
    assert spread(points, np.array([r.segment for r in found])) <= 1.2 * best
