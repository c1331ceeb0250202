"""Join keys between fact and dimension tables. Short keys are null for null, NaN or overflowing input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName, as_column


def date_key(day: ColumnOrName) -> Column:
    """Format the date as a ``yyyyMMdd`` string. Arithmetic is about twice as fast as a date formatter."""
    digits = (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast(
        "string"
    )
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), "0")


def region_key(region: ColumnOrName) -> Column:
    """Return the first three characters of the lower-cased region. Keys of different regions can collide."""
    return F.substring(F.lower(region), 1, 3)


def truncate_degrees(coordinate: ColumnOrName) -> Column:
    """Truncate a coordinate toward zero: -0.7 gives 0."""
    return as_column(coordinate).try_cast("int")


def location_key(
    country: ColumnOrName, lat: ColumnOrName, long: ColumnOrName
) -> Column:
    """Build a key from the country's first two letters and the truncated coordinates.

    For example, Velmorra, -0.7, -78.2 gives ``ve0-78``. Keys of nearby locations can collide.
    """
    degrees = [
        truncate_degrees(coordinate).cast("string") for coordinate in (lat, long)
    ]
    return F.lower(F.concat(F.substring(country, 1, 2), *degrees))


def exact_location_key(
    country: ColumnOrName, lat: ColumnOrName, long: ColumnOrName
) -> Column:
    """Build a non-null, collision-free key from the full coordinates and country name.

    Adding zero normalises -0.0 to 0.0, since grouping treats them as the same coordinate.
    """
    zero = F.lit(0).cast("float")
    degrees = [
        F.coalesce((as_column(coordinate) + zero).cast("string"), F.lit(""))
        for coordinate in (lat, long)
    ]
    return F.concat_ws("|", *degrees, country)
