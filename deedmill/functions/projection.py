"""Convert State Plane coordinates in feet to longitude and latitude.

Uses the formulas for the Lambert conformal conic projection with two standard parallels
(Snyder, *Map Projections: A Working Manual*, 1987, chapter 15), expressed in isometric latitude.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each iteration reduces the latitude error at least 150-fold; six reach double precision.
_LATITUDE_ITERATIONS = 6


@dataclass(frozen=True)
class LambertConformalConic:
    """A Lambert conformal conic projection for the northern hemisphere. Angles are in degrees."""

    axis_metres: float
    inverse_flattening: float
    standard_parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    unit_metres: float

    def lon_lat(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert projected coordinates to longitude and latitude, without a datum shift."""
        south, north = self.standard_parallels
        cone_const = math.log(
            self._parallel_radius(south) / self._parallel_radius(north)
        ) / (self._isometric(north) - self._isometric(south))
        rho_equator = (
            self._parallel_radius(south)
            / cone_const
            * math.exp(cone_const * self._isometric(south))
        )
        rho_origin = rho_equator * math.exp(
            -cone_const * self._isometric(self.origin_latitude)
        )

        dx = x - self.false_easting
        dy = (rho_origin + self.false_northing) - y
        longitude = F.degrees(F.atan2(dx, dy) / cone_const) + self.origin_longitude

        iso_lat = F.log(F.hypot(dx, dy) / rho_equator) / -cone_const
        eccentricity = self._eccentricity
        sphere_iso_lat = iso_lat
        for _ in range(_LATITUDE_ITERATIONS):
            sphere_iso_lat = iso_lat + eccentricity * F.atanh(
                eccentricity * F.tanh(sphere_iso_lat)
            )
        return longitude, F.degrees(F.atan(F.sinh(sphere_iso_lat)))

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _parallel_radius(self, latitude: float) -> float:
        """Return the radius of the parallel at ``latitude``, in projection units."""
        lat_radians = math.radians(latitude)
        curvature = math.sqrt(1 - (self._eccentricity * math.sin(lat_radians)) ** 2)
        return self.axis_metres / self.unit_metres * math.cos(lat_radians) / curvature

    def _isometric(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )


# Projection used by the tax roll's coordinates (EPSG:2263, US survey feet).
STATE_PLANE = LambertConformalConic(
    axis_metres=6378137.0,
    inverse_flattening=298.257222101,
    standard_parallels=(40.66666666666666, 41.03333333333333),
    origin_latitude=40.16666666666666,
    origin_longitude=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_metres=0.3048006096012192,
)
