"""Date expressions: integer date keys, ages and age bands, UTC day and hour.

Day and hour bucketing of event instants is done on epoch microseconds so the
result is the UTC day or hour whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the patient dimension, in label order; anything else,
# including an unknown age, falls in the last band.
AGE_BANDS = ("Under 18", "18-34", "35-54", "55-74", "75+")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd of a date (2024-12-29 -> 20241229); NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_day(d: Column | str) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(_col(d))


def age_completed_years(dob: Column | str, as_of: Column) -> Column:
    """Whole years from dob to as_of (born 2000-02-29: 17 on 2018-02-28, 18 on 2018-03-01).

    Future births give negative ages, truncated toward zero.
    """
    dob = _col(dob)
    return F.timestamp_diff("YEAR", dob, as_of).cast("int")


def age_calendar_years(dob: Column | str, as_of: Column) -> Column:
    """Calendar-year boundaries crossed between dob and as_of."""
    dob = _col(dob)
    return (F.year(as_of) - F.year(dob)).cast("int")


def age_band(age: Column | str) -> Column:
    """Band an age; NULL and ages of 75 and over land in '75+'."""
    age = _col(age)
    return (
        F.when(age < 18, F.lit(AGE_BANDS[0]))
        .when(age.between(18, 34), F.lit(AGE_BANDS[1]))
        .when(age.between(35, 54), F.lit(AGE_BANDS[2]))
        .when(age.between(55, 74), F.lit(AGE_BANDS[3]))
        .otherwise(F.lit(AGE_BANDS[4]))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
