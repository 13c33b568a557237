"""Reports over the star schema.

Every report aggregates with Spark's two-phase (partial, then final)
aggregation, so a hospital or doctor that holds a third of all visits is
reduced on the map side before the shuffle. Means and percentages are
computed exactly and rounded half away from zero (see functions.numeric).
Sort orders state their NULL placement explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import full_name, half_away_ratio


def avg_stay_by_hospital(visits: DataFrame) -> DataFrame:
    """Visits and mean stay (1 place) per hospital name; highest mean first, NULL mean first."""
    return (
        visits.groupBy("hospital")
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.sum("length_of_stay").alias("_stay_sum"),
            F.count("length_of_stay").alias("_stay_n"),
        )
        .select(
            "hospital",
            "total_visits",
            half_away_ratio("_stay_sum", "_stay_n", 1, "decimal(10,1)").alias("avg_length_of_stay_days"),
        )
        .orderBy(F.col("avg_length_of_stay_days").desc_nulls_first(), F.col("hospital").asc_nulls_last())
    )


def billing_by_insurer(visits: DataFrame) -> DataFrame:
    """Visits, billed total and mean bill per insurer name; largest total first."""
    return (
        visits.groupBy("insurance_provider")
        .agg(F.count(F.lit(1)).alias("total_visits"), F.sum("billing_amount").alias("total_billed"))
        .select(
            "insurance_provider",
            "total_visits",
            F.col("total_billed").cast("decimal(22,2)").alias("total_billed"),
            half_away_ratio("total_billed", "total_visits", 2, "decimal(14,2)").alias("avg_billed_per_visit"),
        )
        .orderBy(F.col("total_billed").desc_nulls_first(), F.col("insurance_provider").asc_nulls_last())
    )


def top_medications(rx: DataFrame, medications: DataFrame, k: int = 10) -> DataFrame:
    """The k most prescribed (medication_name, category) groups with their revenue.

    Ties at the k-th count are broken by name, then category.
    """
    m = medications.select(F.col("medication_id").alias("_m_id"), "medication_name", "category")
    return (
        rx.join(m, rx["medication_id"] == m["_m_id"], "inner")
        .groupBy("medication_name", "category")
        .agg(F.count(F.lit(1)).alias("times_prescribed"), F.sum("total_cost").alias("total_revenue"))
        .select("medication_name", "category", "times_prescribed",
                F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(F.col("times_prescribed").desc(), F.col("medication_name").asc_nulls_last(),
                 F.col("category").asc_nulls_last())
        .limit(k)
    )


def diagnoses_by_age_group(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Visits per (patient age band, diagnosis); bands in text order, then count descending."""
    p = patients.select(F.col("patient_id").alias("_p_id"), "age_group")
    return (
        visits.join(p, visits["patient_id"] == p["_p_id"], "inner")
        .groupBy("age_group", "diagnosis")
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .orderBy(F.col("age_group").asc_nulls_last(), F.col("visit_count").desc(),
                 F.col("diagnosis").asc_nulls_last())
    )


def _calendar_months(dates: DataFrame) -> DataFrame:
    return dates.select("julian_day", "year_num", "month_num", "month_name", "quarter")


def monthly_admissions(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """Admissions per calendar month of the calendar dimension, in time order.

    Visits are first reduced to admissions per date key, so the join with the
    calendar moves one row per distinct day rather than one per visit.
    """
    per_day = (
        visits.where(F.col("admission_date").isNotNull())
        .groupBy("admission_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cal = _calendar_months(dates)
    return (
        per_day.join(F.broadcast(cal), per_day["admission_date"] == cal["julian_day"], "inner")
        .groupBy("year_num", "month_num", "month_name")
        .agg(F.sum("_n").cast("bigint").alias("admissions"))
        .orderBy("year_num", "month_num")
    )


def quarterly_billing(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """Visits and billed totals per admission quarter, in time order."""
    per_day = (
        visits.where(F.col("admission_date").isNotNull())
        .groupBy("admission_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("billing_amount").alias("_billed"))
    )
    cal = _calendar_months(dates)
    return (
        per_day.join(F.broadcast(cal), per_day["admission_date"] == cal["julian_day"], "inner")
        .groupBy("year_num", "quarter")
        .agg(F.sum("_n").cast("bigint").alias("visits"), F.sum("_billed").cast("decimal(22,2)").alias("total_billed"))
        .orderBy("year_num", "quarter")
    )


def top_doctors(visits: DataFrame, doctors: DataFrame, k: int = 10) -> DataFrame:
    """The k doctors with most visits, with distinct patients seen and their own hospital.

    Visits are reduced per doctor first; the doctor dimension is joined to
    that small result. Ties at the k-th count are broken by doctor_id.
    """
    per_doctor = (
        visits.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("total_visits"),
             F.count_distinct("patient_id").alias("unique_patients_seen"))
    )
    d = doctors.select(F.col("doctor_id").alias("_d_id"), "first_name", "last_name", "specialty", "hospital_affi")
    return (
        per_doctor.join(d, per_doctor["doctor_id"] == d["_d_id"], "inner")
        .orderBy(F.col("total_visits").desc(), F.col("doctor_id").asc())
        .limit(k)
        .select(
            full_name("first_name", "last_name").alias("doctor_name"),
            "specialty",
            F.col("hospital_affi").alias("hospital"),
            "unique_patients_seen",
            "total_visits",
        )
    )


def repeat_patients(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients with more than one visit (no time window), with visit count and billing."""
    per_patient = (
        visits.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("visit_count"), F.sum("billing_amount").alias("total_billed"))
        .where(F.col("visit_count") > 1)
    )
    p = patients.select(F.col("patient_id").alias("_p_id"), "first_name", "last_name")
    return (
        per_patient.join(p, per_patient["patient_id"] == p["_p_id"], "inner")
        .select(
            "patient_id",
            full_name("first_name", "last_name").alias("patient_name"),
            "visit_count",
            F.col("total_billed").cast("decimal(22,2)").alias("total_billed"),
        )
        .orderBy(F.col("visit_count").desc(), F.col("patient_id").asc())
    )


def revenue_by_procedure_category(visits: DataFrame, procedures: DataFrame) -> DataFrame:
    """Procedures, revenue and mean charge per medical category; NULL revenue first."""
    p = procedures.select(F.col("procedure_id").alias("_p_id"), "medical_category")
    return (
        visits.join(p, visits["procedure_id"] == p["_p_id"], "inner")
        .groupBy("medical_category")
        .agg(
            F.count(F.lit(1)).alias("procedure_count"),
            F.sum("procedure_charge").alias("total_revenue"),
            F.count("procedure_charge").alias("_charged"),
        )
        .select(
            "medical_category",
            "procedure_count",
            F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
            half_away_ratio("total_revenue", "_charged", 2, "decimal(14,2)").alias("avg_charge"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("medical_category").asc_nulls_last())
    )


def refill_rate_by_category(rx: DataFrame, medications: DataFrame) -> DataFrame:
    """Share of prescriptions allowing refills per medication category (0-100, 1 place)."""
    m = medications.select(F.col("medication_id").alias("_m_id"), "category")
    return (
        rx.join(m, rx["medication_id"] == m["_m_id"], "inner")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_prescriptions"),
            F.count(F.when(F.col("refill_allowed"), F.lit(1))).alias("refillable_count"),
        )
        .select(
            "category",
            "total_prescriptions",
            "refillable_count",
            half_away_ratio("100 * refillable_count", "total_prescriptions", 1, "decimal(4,1)").alias(
                "refillable_pct"
            ),
        )
        .orderBy(F.col("refillable_pct").desc_nulls_first(), F.col("category").asc_nulls_last())
    )
