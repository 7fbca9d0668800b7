"""WKB point parsing and coordinate projections from degrees to metres."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN_EARTH_RADIUS = 6371008.8


@dataclass(frozen=True)
class Ellipsoid:
    semi_major_axis: float
    inverse_flattening: float

    @property
    def eccentricity_squared(self) -> float:
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening


@dataclass(frozen=True)
class MercatorGrid:
    """A transverse Mercator grid on a local datum. ``datum_shift`` is the geocentric offset from WGS84 in metres."""

    ellipsoid: Ellipsoid
    datum_shift: tuple[float, float, float]
    origin_latitude: float
    central_meridian: float
    scale_factor: float
    false_easting: float
    false_northing: float


WGS84 = Ellipsoid(6378137.0, 298.257223563)

# The parameters of EPSG:5234.
NATIONAL_GRID = MercatorGrid(
    ellipsoid=Ellipsoid(6377276.345, 300.8017),
    datum_shift=(97.0, -787.0, -86.0),
    origin_latitude=7.000480277778,
    central_meridian=80.771711111111,
    scale_factor=0.9999238418,
    false_easting=200000.0,
    false_northing=200000.0,
)


def parse_wkb_point(geometry: str) -> tuple[Column, Column]:
    """Parse x and y from a 2D well-known binary (WKB) point in either byte order. Return nulls for any other value."""

    def read_coordinate(start: int) -> Column:
        bytes_sql = f"substring(`{geometry}`, {start}, 8)"
        reversed_bytes_sql = " || ".join(
            f"substring(`{geometry}`, {start + offset}, 1)"
            for offset in reversed(range(8))
        )
        big_endian = F.expr(
            f"IF(length(`{geometry}`) = 21, CASE substring(`{geometry}`, 1, 5) "
            f"WHEN X'0000000001' THEN {bytes_sql} WHEN X'0101000000' THEN {reversed_bytes_sql} END, NULL)"
        )
        return _double_from_bytes(big_endian)

    return read_coordinate(6), read_coordinate(14)


def _double_from_bytes(big_endian: Column) -> Column:
    """Decode 8 bytes as an IEEE 754 double. Spark has no such cast, so it is rebuilt exactly from its bit fields."""
    hex_digits = F.hex(big_endian)
    sign_and_exponent = F.conv(F.substring(hex_digits, 1, 3), 16, 10).cast("int")
    fraction = F.conv(F.substring(hex_digits, 4, 13), 16, 10).cast("long")
    exponent = sign_and_exponent % 2048
    magnitude = (
        F.when(exponent == 2047, F.when(fraction == 0, math.inf).otherwise(math.nan))
        .when(exponent == 0, fraction * 2.0**-1074)
        .otherwise((1 + fraction * 2.0**-52) * F.pow(2.0, exponent - 1023))
    )
    return magnitude * F.when(sign_and_exponent >= 2048, -1.0).otherwise(1.0)


def with_local_plane(points: DataFrame, true_scale_latitude: float) -> DataFrame:
    """Add ``x`` and ``y`` in metres, using an equirectangular projection of ``longitude`` and ``latitude``."""
    parallel_radius = MEAN_EARTH_RADIUS * math.cos(math.radians(true_scale_latitude))
    return points.selectExpr(
        "*",
        f"{parallel_radius!r}D * radians(longitude) AS x",
        f"{MEAN_EARTH_RADIUS!r}D * radians(latitude) AS y",
    )


def with_grid_coordinates(
    points: DataFrame, grid: MercatorGrid = NATIONAL_GRID
) -> DataFrame:
    """Add easting ``x`` and northing ``y`` from WGS84 ``longitude`` and ``latitude``, using the Krueger series."""
    n = 1 / (2 * grid.ellipsoid.inverse_flattening - 1)
    e = math.sqrt(grid.ellipsoid.eccentricity_squared)
    radius = (
        grid.scale_factor
        * grid.ellipsoid.semi_major_axis
        / (1 + n)
        * (1 + n**2 / 4 + n**4 / 64)
    )
    series = {
        2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
        4: 13 * n**2 / 48 - 3 * n**3 / 5,
        6: 61 * n**3 / 240,
    }

    origin_sine = math.sin(math.radians(grid.origin_latitude))
    origin_xi = math.atan(
        math.sinh(math.atanh(origin_sine) - e * math.atanh(e * origin_sine))
    )
    origin_xi += sum(
        coeff * math.sin(order * origin_xi) for order, coeff in series.items()
    )

    conformal_tan = F.sinh(F.atanh(F.sin("_phi")) - e * F.atanh(e * F.sin("_phi")))
    dlon = F.col("_lambda") - math.radians(grid.central_meridian)
    spherical = _with_local_datum(points, grid).withColumns(
        {
            "_xi": F.atan2(conformal_tan, F.cos(dlon)),
            "_eta": F.asinh(F.sin(dlon) / F.hypot(conformal_tan, F.cos(dlon))),
        }
    )
    xi, eta = F.col("_xi"), F.col("_eta")
    east = eta + sum(
        coeff * F.cos(order * xi) * F.sinh(order * eta)
        for order, coeff in series.items()
    )
    north = xi + sum(
        coeff * F.sin(order * xi) * F.cosh(order * eta)
        for order, coeff in series.items()
    )
    return spherical.select(
        *points.columns,
        (grid.false_easting + radius * east).alias("x"),
        (grid.false_northing + radius * (north - origin_xi)).alias("y"),
    )


def _with_local_datum(points: DataFrame, grid: MercatorGrid) -> DataFrame:
    """Add ``_phi`` and ``_lambda`` in radians on the grid's datum, using a geocentric shift and Bowring's formula."""
    phi = F.radians("latitude")
    lam = F.radians("longitude")
    prime_vertical_radius = WGS84.semi_major_axis / F.sqrt(
        1 - WGS84.eccentricity_squared * F.sin(phi) ** 2
    )
    dx, dy, dz = grid.datum_shift
    geocentric = points.withColumns(
        {
            "_gx": prime_vertical_radius * F.cos(phi) * F.cos(lam) + dx,
            "_gy": prime_vertical_radius * F.cos(phi) * F.sin(lam) + dy,
            "_gz": prime_vertical_radius * (1 - WGS84.eccentricity_squared) * F.sin(phi)
            + dz,
        }
    )
    a = grid.ellipsoid.semi_major_axis
    e2 = grid.ellipsoid.eccentricity_squared
    b = a * math.sqrt(1 - e2)
    axis_distance = F.hypot("_gx", "_gy")
    z = F.col("_gz")
    theta = F.atan2(z * a, axis_distance * b)
    latitude = F.atan2(
        z + e2 / (1 - e2) * b * F.sin(theta) ** 3,
        axis_distance - e2 * a * F.cos(theta) ** 3,
    )
    return geocentric.withColumns({"_phi": latitude, "_lambda": F.atan2("_gy", "_gx")})
