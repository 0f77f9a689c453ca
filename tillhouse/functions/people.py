"""Demographic attributes derived from a birth date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.numbers import parse_integer
from tillhouse.functions.times import epoch_day_to_date

# Minimum age (inclusive) of each age band.
AGE_BANDS = {"18_24": 18, "25_29": 25, "30_34": 30, "35_39": 35, "40_49": 40, "50": 50}

# Start date (month, day) of each zodiac sign.
ZODIAC_SIGNS = {
    "水瓶座": (1, 20),
    "双鱼座": (2, 19),
    "白羊座": (3, 21),
    "金牛座": (4, 20),
    "双子座": (5, 21),
    "巨蟹座": (6, 22),
    "狮子座": (7, 23),
    "处女座": (8, 23),
    "天秤座": (9, 23),
    "天蝎座": (10, 24),
    "射手座": (11, 23),
    "摩羯座": (12, 22),
}


def parse_birth_date(epoch_days: ColumnOrName) -> Column:
    """Parse a string of days since the Unix epoch into a date, or null if it is invalid."""
    return epoch_day_to_date(parse_integer(epoch_days))


def _month_and_day(date_col: ColumnOrName) -> Column:
    return F.month(date_col) * 100 + F.dayofmonth(date_col)


def age_on(birth_date: ColumnOrName, as_of_date: date | Column) -> Column:
    """Return the age in completed years. A 29 February birthday is treated as 1 March in non-leap years."""
    is_before_birthday = _month_and_day(birth_date) > _month_and_day(F.lit(as_of_date))
    return (
        F.year(F.lit(as_of_date)) - F.year(birth_date) - is_before_birthday.cast("int")
    )


def age_band(age: ColumnOrName) -> Column:
    """Return the age band label, or null if the age is below the lowest band."""
    age = as_column(age)
    return F.coalesce(
        *[F.when(age >= min_age, band) for band, min_age in reversed(AGE_BANDS.items())]
    )


def decade(birth_date: ColumnOrName) -> Column:
    return F.year(birth_date) - F.year(birth_date) % 10


def zodiac_sign(birth_date: ColumnOrName) -> Column:
    birth_mmdd = _month_and_day(birth_date)
    sign_cases = [
        F.when(birth_mmdd >= month * 100 + day, sign)
        for sign, (month, day) in reversed(ZODIAC_SIGNS.items())
    ]
    wraparound_sign = F.when(birth_mmdd.isNotNull(), next(reversed(ZODIAC_SIGNS)))
    return F.coalesce(*sign_cases, wraparound_sign)
