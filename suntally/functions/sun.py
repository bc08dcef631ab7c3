"""Solar position calculations, accurate to about one degree."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, sin


@dataclass(frozen=True)
class Location:
    """Latitude and longitude (degrees north and east, as numbers or column names) and the local time zone.

    Defaults to the center of the fleet's region.
    """

    latitude: float | str = 52.0
    longitude: float | str = 5.0
    zone: str = "CET"

    def daily_sunlight(self, day_col: str) -> Column:
        """Return daily extraterrestrial irradiation on a horizontal surface, in equivalent hours of overhead sun."""
        latitude = f"radians({self.latitude})"
        declination = _declination_sql(day_col)
        sunset_angle = (
            f"acos(greatest(-1, least(1, -tan({latitude}) * tan({declination}))))"
        )
        return expr(
            f"24 / pi() * ({sunset_angle} * sin({latitude}) * sin({declination})"
            f" + cos({latitude}) * cos({declination}) * sin({sunset_angle}))"
        )

    def sun_direction(self, time_col: str) -> dict[str, Column]:
        """Return the ``east``, ``north`` and ``up`` components of the unit vector toward the sun at a local time."""
        utc = f"convert_timezone('{self.zone}', 'UTC', {time_col})"
        day_angle = f"2 * pi() * (dayofyear({time_col}) - 81) / 364"
        equation_of_time = f"9.87D * sin(2 * {day_angle}) - 7.53D * cos({day_angle}) - 1.5D * sin({day_angle})"
        minutes = f"60 * hour({utc}) + minute({utc}) + {equation_of_time}"
        hour_angle = expr(f"radians(({minutes}) / 4 + {self.longitude} - 180)")
        declination = expr(_declination_sql(time_col))
        polar_component = sin(declination)
        meridian_component = cos(declination) * cos(hour_angle)
        sin_lat = expr(f"sin(radians({self.latitude}))")
        cos_lat = expr(f"cos(radians({self.latitude}))")
        return {
            "east": -cos(declination) * sin(hour_angle),
            "north": polar_component * cos_lat - meridian_component * sin_lat,
            "up": polar_component * sin_lat + meridian_component * cos_lat,
        }


def _declination_sql(day_col: str) -> str:
    return f"radians(23.45D * sin(2 * pi() * (284 + dayofyear({day_col})) / 365))"
