"""Shared areas of polygon layers against counted unit squares and known shapes."""

import numpy as np
import pytest

from encinar.operators.overlay import covered_areas

SCHEMA = "feature_id long, geometry array<array<array<array<double>>>>"


def box(x1, y1, x2, y2):
    return [[float(x), float(y)] for x, y in ((x1, y1), (x2, y1), (x2, y2), (x1, y2), (x1, y1))]


def measured(spark, zones, cover, **options):
    found = covered_areas(spark.createDataFrame(zones, SCHEMA), spark.createDataFrame(cover, SCHEMA), **options)
    return {r.feature_id: (r.area, r.covered) for r in found.collect()}


@pytest.mark.parametrize("strip_height", [0.7, 4.0, 100.0])
def test_random_boxes_match_counted_squares(spark, strip_height):
    rng, side = np.random.default_rng(4), 24

    def layer(n):
        features, grids = [], []
        for i in range(n):
            rings, grid = [], np.zeros((side, side), bool)
            for _ in range(3):
                (x1, x2), (y1, y2) = (np.sort(rng.choice(side + 1, 2, replace=False)) for _ in range(2))
                rings.append(box(x1, y1, x2, y2)[::int(rng.choice([1, -1]))])
                grid[y1:y2, x1:x2] ^= True  # the even-odd rule
            features.append((i, [rings[:2], rings[2:]]))
            grids.append(grid)
        return features, grids

    (zones, zone_grids), (cover, cover_grids) = layer(6), layer(4)
    covered = np.any(cover_grids, axis=0)
    found = measured(spark, zones, cover, strip_height=strip_height)
    for i, grid in enumerate(zone_grids):
        assert found[i] == pytest.approx((grid.sum(), (grid & covered).sum()), abs=1e-9)


def test_slanted_edges_that_cross(spark):
    diamond = [[0.0, -1.0], [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]]  # not closed
    zones = [(1, [[diamond]]), (2, [[box(5, 5, 6, 6)]]), (3, [[box(0, 0, 2, 2)]]), (4, None)]
    cover = [(1, [[box(0, -3, 3, 3)]]), (2, [[box(0.5, -3, 3, 3)]]), (3, [[[[0.0, 0.0], [-2.0, 2.0], [-2.0, 0.0], [0.0, 0.0]]]])]
    found = measured(spark, zones, cover)
    # Half of the diamond, and of its upper left quarter the triangle under the slope y = -x.
    assert found[1] == pytest.approx((2.0, 1.25))
    assert found[2] == (1.0, 0.0) and found[3] == pytest.approx((4.0, 4.0)) and len(found) == 3
    assert measured(spark, zones, [])[3] == pytest.approx((4.0, 0.0))
