"""Star schema: five dimensions and two facts over the staged tables.

Dimensions and facts keep every row of the table they are built from; lookups
are left joins, so an unknown or NULL id yields NULL attributes, never a
dropped row. Lookup tables are small: Spark broadcasts them when their
measured size is under the broadcast threshold and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardstar.functions import age_band, age_calendar_years, age_completed_years, date_key

DEFAULT_CALENDAR_START = dt.date(2010, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2029, 12, 31)

DIM_DATE_COLUMNS = [
    "julian_day", "actual_dt", "day_name", "day_abbrev", "day_in_year", "day_in_month", "day_in_week",
    "month_name", "month_abbrev", "month_num", "year_name", "year_num", "quarter",
]


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
    style: str = "full",
) -> DataFrame:
    """Calendar dimension, one row per day from `start` to `end`, both included.

    style="full": English weekday and month names with three-letter
    abbreviations, ISO weekday (Monday 1 to Sunday 7).
    style="short": three-letter names in both name columns and weekdays
    counted from Sunday 0 to Saturday 6.
    """
    if style not in ("full", "short"):
        raise ValueError(f"unknown calendar style: {style}")
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("calendar end precedes start")
    d = F.col("actual_dt")
    if style == "full":
        day_name, month_name = F.date_format(d, "EEEE"), F.date_format(d, "MMMM")
        day_in_week = (F.weekday(d) + 1).cast("int")
    else:
        day_name, month_name = F.date_format(d, "EEE"), F.date_format(d, "MMM")
        day_in_week = (F.dayofweek(d) - 1).cast("int")
    parts = max(1, min(64, days // 20000 + 1))
    return (
        spark.range(0, days, 1, parts)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("actual_dt"))
        .select(
            date_key(d).alias("julian_day"),
            d,
            day_name.alias("day_name"),
            F.date_format(d, "EEE").alias("day_abbrev"),
            F.dayofyear(d).cast("int").alias("day_in_year"),
            F.dayofmonth(d).cast("int").alias("day_in_month"),
            day_in_week.alias("day_in_week"),
            month_name.alias("month_name"),
            F.date_format(d, "MMM").alias("month_abbrev"),
            F.month(d).cast("int").alias("month_num"),
            F.date_format(d, "yyyy").alias("year_name"),
            F.year(d).cast("int").alias("year_num"),
            F.quarter(d).cast("int").alias("quarter"),
        )
    )


def calendar_coverage(
    visits: DataFrame,
    prescriptions: DataFrame,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """Visit and prescription dates outside the calendar range, with row counts.

    Columns: source_table, date_column, date_value, rows.
    """
    lo, hi = F.lit(start), F.lit(end)
    parts = []
    for table, df, cols in (
        ("hospital_visits", visits, ("admission_date", "discharge_date")),
        ("prescriptions", prescriptions, ("prescribed_date",)),
    ):
        for c in cols:
            parts.append(
                df.where(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))
                .groupBy(F.col(c).alias("date_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("source_table"), F.lit(c).alias("date_column"), "date_value", "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_medication(medications: DataFrame) -> DataFrame:
    return medications.select("medication_id", "medication_name", "pharma_company", "category")


def dim_procedure(procedures: DataFrame) -> DataFrame:
    return procedures.select("procedure_id", "procedure_name", "medical_category")


def dim_doctor(
    doctors: DataFrame, hospitals: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Doctors with their hospital's name, phone, zip, city and state.

    Each hop is a left join on the previous hop's key, so a missing link
    leaves that column and every later one NULL.
    """
    h = hospitals.select(
        F.col("hospital_id").alias("_h_id"),
        F.col("hospital_name").alias("_h_name"),
        F.col("address_id").alias("_a_id"),
        F.col("hospital_phone_no").alias("_h_phone"),
    )
    a = addresses.select(F.col("address_id").alias("_a_key"), F.col("city_id").alias("_c_id"),
                         F.col("zip").alias("_zip"))
    c = cities.select(F.col("city_id").alias("_c_key"), F.col("state_id").alias("_s_id"),
                      F.col("city_name").alias("_city"))
    s = states.select(F.col("state_id").alias("_s_key"), F.col("state_name").alias("_state"))
    return (
        doctors.join(h, doctors["hospital_affi"] == h["_h_id"], "left")
        .join(a, F.col("_a_id") == F.col("_a_key"), "left")
        .join(c, F.col("_c_id") == F.col("_c_key"), "left")
        .join(s, F.col("_s_id") == F.col("_s_key"), "left")
        .select(
            "doctor_id", "first_name", "last_name", "specialty", "doc_phone_no",
            F.col("_h_name").alias("hospital_affi"),
            F.col("_state").alias("hospital_state"),
            F.col("_city").alias("hospital_city"),
            F.col("_zip").alias("hospital_zip"),
            F.col("_h_phone").alias("hospital_phone_no"),
        )
    )


def patient_policies(patient_insurance: DataFrame, insurance_providers: DataFrame) -> DataFrame:
    """Primary and secondary insurer per patient: the two lowest known insurer ids.

    Pairs with an unknown insurer drop before ranking; repeated pairs share a
    rank. The rank filter is planned as a group limit that also runs before
    the shuffle, so a patient with very many policies sends at most two rows
    per map task.
    """
    ins = insurance_providers.select("insurance_provider_id", "provider_name", "plan_type")
    ranked = (
        patient_insurance.select("patient_id", "insurance_provider_id")
        .where(F.col("patient_id").isNotNull())
        .join(ins, "insurance_provider_id", "inner")
        .withColumn(
            "_rank",
            F.dense_rank().over(Window.partitionBy("patient_id").orderBy("insurance_provider_id")),
        )
        .where(F.col("_rank") <= 2)
    )

    def pick(rank: int, c: str) -> Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(c)))

    return ranked.groupBy("patient_id").agg(
        pick(1, "provider_name").alias("primary_insur_prov"),
        pick(1, "plan_type").alias("primary_plan_type"),
        pick(2, "provider_name").alias("secondary_insur_prov"),
        pick(2, "plan_type").alias("secondary_plan_type"),
    )


def dim_patient(
    patients: DataFrame,
    patient_insurance: DataFrame,
    insurance_providers: DataFrame,
    as_of: dt.date | None = None,
    age_mode: str = "completed",
) -> DataFrame:
    """Patients with age at `as_of` (default: today), age band, and two insurers.

    age_mode="completed" counts whole years lived; "calendar" counts
    calendar-year boundaries crossed.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of)
    if age_mode == "completed":
        age = age_completed_years("dob", as_of_col)
    elif age_mode == "calendar":
        age = age_calendar_years("dob", as_of_col)
    else:
        raise ValueError(f"unknown age mode: {age_mode}")
    policies = patient_policies(patient_insurance, insurance_providers)
    return (
        patients.withColumn("age", age)
        .join(policies, "patient_id", "left")
        .select(
            "patient_id", "first_name", "last_name", "dob", "age",
            age_band("age").alias("age_group"),
            "sex",
            F.lit(None).cast("string").alias("patient_phone_no"),
            "blood_type", "primary_insur_prov", "primary_plan_type", "secondary_insur_prov", "secondary_plan_type",
        )
    )


def fact_prescription(prescriptions: DataFrame, medications: DataFrame) -> DataFrame:
    """One row per prescription with its date key, unit cost and exact extended cost."""
    meds = medications.select(F.col("medication_id").alias("_m_id"), F.col("medication_cost").alias("_cost"))
    return prescriptions.join(meds, prescriptions["medication_id"] == meds["_m_id"], "left").select(
        "prescription_id", "patient_id", "doctor_id", "medication_id",
        date_key("prescribed_date").alias("prescribed_date"),
        "quantity", "dosage", "frequency",
        F.col("_cost").alias("medication_cost"),
        (F.col("quantity") * F.col("_cost")).cast("decimal(12,2)").alias("total_cost"),
        "refill_allowed", "refill_count",
    )


def fact_hospital_visit(
    visits: DataFrame, hospitals: DataFrame, insurance_providers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """One row per visit with date keys, hospital and insurer names, charges and stay length."""
    h = hospitals.select(F.col("hospital_id").alias("_h_id"), F.col("hospital_name").alias("_hospital"))
    i = insurance_providers.select(F.col("insurance_provider_id").alias("_i_id"),
                                   F.col("provider_name").alias("_insurer"))
    p = procedures.select(F.col("procedure_id").alias("_p_id"), F.col("procedure_charge").alias("_charge"))
    return (
        visits.join(h, visits["hospital_id"] == h["_h_id"], "left")
        .join(i, visits["insurance_provider_id"] == i["_i_id"], "left")
        .join(p, visits["procedure_id"] == p["_p_id"], "left")
        .select(
            "visit_id",
            date_key("admission_date").alias("admission_date"),
            date_key("discharge_date").alias("discharge_date"),
            "patient_id", "doctor_id",
            F.col("_hospital").alias("hospital"),
            F.col("_insurer").alias("insurance_provider"),
            "room_no", "admission_type", "diagnosis", "procedure_id",
            F.col("_charge").alias("procedure_charge"),
            F.lit(None).cast("decimal(12,2)").alias("room_charge"),
            F.lit(None).cast("decimal(12,2)").alias("misc_charge"),
            F.coalesce(F.col("_charge"), F.lit(0).cast("decimal(12,2)")).alias("billing_amount"),
            F.datediff("discharge_date", "admission_date").cast("int").alias("length_of_stay"),
        )
    )
