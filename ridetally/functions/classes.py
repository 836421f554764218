"""Temperature, wind and season categories used as grouping keys in reports. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature categories and the inclusive bounds of `normal`, in degrees Celsius.
TEMP_CLASSES = ("cold", "normal", "warm")
NORMAL_FROM, NORMAL_THROUGH = 10, 20

# Wind categories and the inclusive upper bounds of the first two, in km/h.
WIND_CLASSES = ("no_wind", "windy", "very_windy")
NO_WIND_THROUGH, WINDY_THROUGH = 12, 18

# Season names, indexed by season code (0 to 3).
SEASON_NAMES = ("spring", "summer", "fall", "winter")


def temp_class(celsius: Column) -> Column:
    """Bucket a temperature. NaN maps to `warm` because Spark orders it above every number."""
    cold, normal, warm = TEMP_CLASSES
    return (
        F.when(celsius < NORMAL_FROM, cold)
        .when(celsius <= NORMAL_THROUGH, normal)
        .when(celsius.isNotNull(), warm)
    )


def wind_class(speed: Column) -> Column:
    """Bucket a wind speed. NaN maps to `very_windy` because Spark orders it above every number."""
    no_wind, windy, very_windy = WIND_CLASSES
    return (
        F.when(speed <= NO_WIND_THROUGH, no_wind)
        .when(speed <= WINDY_THROUGH, windy)
        .when(speed.isNotNull(), very_windy)
    )


def season_code(number: Column) -> Column:
    """Truncate the number toward zero, returning null if the result is not a valid season code."""
    return F.when((number > -1) & (number < len(SEASON_NAMES)), number.try_cast("int"))


def season_class(number: Column) -> Column:
    return F.get(F.lit(list(SEASON_NAMES)), season_code(number))
