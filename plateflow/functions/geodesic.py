"""Distances between points given as latitude and longitude in degrees.

:func:`geodesic_km` is the shortest path on the WGS-84 ellipsoid, by Vincenty's inverse method
(Survey Review 23, 1975), vectorised with NumPy over Arrow batches. Where that method does not
converge, for points almost opposite each other, the path's azimuth is found by bisection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# Mean earth radius in km for spherical distances.
MEAN_RADIUS_KM = 6371.0088


def _arc_length(sigma, sin_sigma, cos_sigma, cos2_alpha, cos_2sm) -> np.ndarray:
    """Length in km of an arc ``sigma`` of the auxiliary sphere (Vincenty's series)."""
    a, b = WGS84_A, WGS84_A * (1 - WGS84_F)
    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    return b * big_a * (sigma - d_sigma) / 1000.0


def _ellipsoid_lag(sigma, sin_sigma, cos_sigma, sin_alpha, cos2_alpha, cos_2sm) -> np.ndarray:
    """How much a path's longitude difference on the auxiliary sphere exceeds the true one."""
    c = WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))
    return (1 - c) * WGS84_F * sin_alpha * (
        sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))


def _nearly_opposite_km(u1, u2, big_l) -> np.ndarray:
    """Distance by bisection on the azimuth at the first point, from reduced latitudes.

    With the points swapped or mirrored so that the first lies furthest from the equator, to the
    south, the longitude reached at the second one's latitude grows with the azimuth (Karney,
    Journal of Geodesy 87, 2013).
    """
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u2 = np.where(u1 > 0, -u2, u2)
    u1 = np.minimum(-np.abs(u1), -1e-15)  # south of the equator, be it by a nanometre
    target = np.abs(big_l)

    def path(azimuth):
        sin_alpha = np.sin(azimuth) * np.cos(u1)
        north1 = np.cos(azimuth) * np.cos(u1)
        north2 = np.sqrt(np.maximum(0.0, north1 ** 2 + np.cos(u2) ** 2 - np.cos(u1) ** 2))
        sigma1, sigma2 = np.arctan2(np.sin(u1), north1), np.arctan2(np.sin(u2), north2)
        turned = (np.arctan2(sin_alpha * np.sin(sigma2), np.cos(sigma2))
                  - np.arctan2(sin_alpha * np.sin(sigma1), np.cos(sigma1)))
        sigma = sigma2 - sigma1
        terms = np.sin(sigma), np.cos(sigma)
        cos2_alpha, cos_2sm = 1 - sin_alpha ** 2, np.cos(sigma1 + sigma2)
        return turned - _ellipsoid_lag(sigma, *terms, sin_alpha, cos2_alpha, cos_2sm), \
            _arc_length(sigma, *terms, cos2_alpha, cos_2sm)

    low, high = np.zeros_like(u1), np.full_like(u1, np.pi)
    for _ in range(60):
        middle = (low + high) / 2
        short = path(middle)[0] < target
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return path(high)[1]


def vincenty_km(lat1, lon1, lat2, lon2, max_iter: int = 20, tol: float = 1e-12) -> np.ndarray:
    """Ellipsoidal distance in km for arrays of points in degrees; NaN where a value is missing.

    Longitudes are compared the short way round (across the 180th meridian when shorter).
    """
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype="float64") for v in (lat1, lon1, lat2, lon2))
    big_l = np.radians((lon2 - lon1 + 180.0) % 360.0 - 180.0)
    u1 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    def terms(lam):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.hypot(cos_u2 * sin_lam, cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(divide="ignore", invalid="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0,
                               cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha)
        return sigma, sin_sigma, cos_sigma, sin_alpha, cos2_alpha, cos_2sm

    lam = big_l.copy()
    # rows with a missing coordinate give NaN and must not keep the iteration going
    finite = np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2)
    done = ~finite
    for _ in range(max_iter):
        lam_next = big_l + _ellipsoid_lag(*terms(lam))
        step = np.abs(lam_next - lam)
        lam = np.where(done, lam, lam_next)
        done |= step < tol
        if done.all():
            break
    sigma, sin_sigma, cos_sigma, _, cos2_alpha, cos_2sm = terms(lam)
    km = np.where(sin_sigma == 0, 0.0, _arc_length(sigma, sin_sigma, cos_sigma, cos2_alpha, cos_2sm))
    opposite = finite & (~done | (np.abs(lam) > np.pi) | ((sin_sigma == 0) & (cos_sigma < 0)))
    if opposite.any():
        km[opposite] = _nearly_opposite_km(u1[opposite], u2[opposite], big_l[opposite])
    return np.where(finite, km, np.nan)


@F.pandas_udf(DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_km(lat1.to_numpy(), lon1.to_numpy(), lat2.to_numpy(),
                                 lon2.to_numpy()))


def valid_point(lat: Column, lon: Column) -> Column:
    """Both coordinates present, finite and in range ((0, 0) is a valid point)."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS-84 distance in km; null when either point is missing, NaN or out of range."""
    ok = valid_point(lat1, lon1) & valid_point(lat2, lon2)
    return F.when(ok, _vincenty_udf(lat1, lon1, lat2, lon2))


def unit_xyz_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the mean-radius sphere in earth-centred coordinates, km."""
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(MEAN_RADIUS_KM)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)
