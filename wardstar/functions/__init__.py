"""Column expressions shared by the staging, mart and report layers."""

from wardstar.functions.dates import (
    AGE_BANDS,
    age_band,
    age_calendar_years,
    age_completed_years,
    date_key,
    epoch_day,
    utc_date,
    utc_hour_start,
)
from wardstar.functions.text import full_name, plain_label, trim_spaces, upper_code

__all__ = [
    "AGE_BANDS",
    "age_band",
    "age_calendar_years",
    "age_completed_years",
    "date_key",
    "epoch_day",
    "full_name",
    "plain_label",
    "trim_spaces",
    "upper_code",
    "utc_date",
    "utc_hour_start",
]
