import calendar
import csv
import io
import math
import random
import struct

import numpy as np
import pytest

from headroom.functions.curves import hilbert_index
from headroom.functions.geo import (
    WGS84,
    Ellipsoid,
    MercatorGrid,
    with_grid_coordinates,
    parse_wkb_point,
)
from headroom.functions.scalars import count_weekend_days
from headroom.sources.storage import create_local_table


def test_weekend_day_count_matches_stdlib_calendar(spark):
    months = [
        (year, month)
        for year in (1, 1582, 1900, *range(2000, 2029), 9999)
        for month in range(1, 13)
    ]
    invalid_months = [
        (2025, 0),
        (2025, 13),
        (0, 1),
        (10000, 1),
        (2**31 - 1, 1),
        (None, 1),
    ]
    df = create_local_table(spark, months + invalid_months, "yr int, mon int")
    expected = [
        sum(bool(day) for week in calendar.monthcalendar(*month) for day in week[5:])
        for month in months
    ]
    assert [
        row[0] for row in df.select(count_weekend_days("yr", "mon")).collect()
    ] == expected + [0] * len(invalid_months)


@pytest.mark.parametrize(("order", "flag"), [("<", 1), (">", 0)])
def test_wkb_points_round_trip_exactly(spark, order, flag):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        5e-324,
        2.2e-308,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    values += [rng.uniform(-180, 180) for _ in range(200)]
    points = list(zip(values, reversed(values)))
    geometries = [[struct.pack(f"{order}BIdd", flag, 1, *point)] for point in points]
    df = create_local_table(spark, geometries, "geometry binary")
    assert [
        repr(tuple(row)) for row in df.select(*parse_wkb_point("geometry")).collect()
    ] == list(map(repr, points))


def project_with_redfearn(latitude, longitude, grid):
    """Project a point onto the grid with an independent reference implementation.

    Uses an iterative datum shift, a numerically integrated meridian arc and Redfearn's series.
    """
    phi = math.radians(latitude)
    lam = math.radians(longitude)
    normal_radius = WGS84.semi_major_axis / math.sqrt(
        1 - WGS84.eccentricity_squared * math.sin(phi) ** 2
    )
    z_factor = (1 - WGS84.eccentricity_squared) * math.sin(phi)
    ecef_factors = [
        math.cos(phi) * math.cos(lam),
        math.cos(phi) * math.sin(lam),
        z_factor,
    ]
    x, y, z = normal_radius * np.array(ecef_factors) + grid.datum_shift
    a = grid.ellipsoid.semi_major_axis
    e2 = grid.ellipsoid.eccentricity_squared
    for _ in range(20):
        normal_radius = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
        phi = math.atan2(z + e2 * normal_radius * math.sin(phi), math.hypot(x, y))
    latitudes = np.linspace(math.radians(grid.origin_latitude), phi, 20_001)
    meridian_arc = np.trapezoid(
        a * (1 - e2) / (1 - e2 * np.sin(latitudes) ** 2) ** 1.5, latitudes
    )
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    w = (math.atan2(y, x) - math.radians(grid.central_meridian)) * math.cos(phi)
    easting = normal_radius * (
        w + (1 - t + c) * w**3 / 6 + (5 - 18 * t + t**2 + 14 * c) * w**5 / 120
    )
    northing = meridian_arc + normal_radius * math.tan(phi) * (
        w**2 / 2 + (5 - t + 9 * c) * w**4 / 24
    )
    return (
        grid.false_easting + grid.scale_factor * easting,
        grid.false_northing + grid.scale_factor * northing,
    )


def test_grid_matches_known_utm_coordinates(spark):
    zone_31 = MercatorGrid(
        Ellipsoid(6378137.0, 298.257223563),
        (0.0, 0.0, 0.0),
        0.0,
        3.0,
        0.9996,
        500000.0,
        0.0,
    )
    points = create_local_table(
        spark, [(0.0, 0.0), (45.0, 3.0)], "latitude double, longitude double"
    )
    equator, meridian = with_grid_coordinates(points, zone_31).collect()
    assert (equator.x, meridian.y) == pytest.approx((166021.443, 4982950.400), abs=1e-3)


def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark):
    cells = spark.range(64 * 64).selectExpr(
        "id % 64 + 41984 AS x", "id DIV 64 + 12288 AS y"
    )
    path = sorted(cells.select(hilbert_index("x", "y"), "x", "y").collect())
    assert {
        (b[0] - a[0], abs(b.x - a.x) + abs(b.y - a.y)) for a, b in zip(path, path[1:])
    } == {(1, 1)}
