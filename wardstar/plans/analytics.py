"""Operational analytics over the staged tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardstar.functions import epoch_day, half_away_ratio
from wardstar.operators.distinct import approx_distinct_by_group
from wardstar.operators.intervals import key_to_date, occupancy_by_day


def _zero_money():
    return F.lit(0).cast("decimal(22,2)")


def patient_activity_summary(
    patients: DataFrame, visits: DataFrame, rx: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per staged patient with visit, prescription and event totals.

    Each source is reduced to one row per patient first, so the three joins
    combine tables that are all partitioned on patient_id.
    """
    v = (
        visits.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("billing_amount").alias("total_billed"),
            F.min("admission_date").alias("_first"),
            F.max("admission_date").alias("_last"),
        )
    )
    r = (
        rx.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("total_cost").alias("rx_cost"))
    )
    e = events.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("events"))
    p = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    return (
        p.join(v, "patient_id", "left")
        .join(r, "patient_id", "left")
        .join(e, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            F.coalesce(F.col("total_billed").cast("decimal(22,2)"), _zero_money()).alias("total_billed"),
            F.coalesce("prescriptions", F.lit(0)).cast("bigint").alias("prescriptions"),
            F.coalesce(F.col("rx_cost").cast("decimal(22,2)"), _zero_money()).alias("rx_cost"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            key_to_date("_first").alias("first_admission"),
            key_to_date("_last").alias("last_admission"),
        )
    )


# Readmission lookback in days and the width of the blocks that bound it.
READMISSION_WINDOW_DAYS = 30
_BLOCK_DAYS = READMISSION_WINDOW_DAYS + 1


def readmissions_within_30_days(visits: DataFrame, window_days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Visits starting within `window_days` after an earlier discharge of the same patient.

    The previous visit is the qualifying one with the latest discharge (ties:
    smallest visit_id). Instead of pairing a patient's visits, admissions and
    discharges become events on one timeline. Time is cut into blocks of
    window_days + 1 days; every discharge is also copied into the next block,
    so each admission finds all discharges of the lookback window inside its
    own (patient, block) partition. A running maximum over that partition's
    timeline gives the latest discharge at or before each admission. Work is
    linear in the visits, and one patient's history is split by block.

    At equal days, discharges of stays that began earlier sort before the
    admission (they qualify); same-day stays sort after it (their admission is
    not earlier), which also keeps a visit from matching itself.
    """
    block_days = window_days + 1
    eligible = visits.where(
        F.col("patient_id").isNotNull()
        & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).select("visit_id", "patient_id", "admission_date", "discharge_date")
    disc_day = epoch_day("discharge_date")
    discharges = eligible.select(
        "patient_id",
        disc_day.alias("_t"),
        F.when(F.col("discharge_date") > F.col("admission_date"), F.lit(0)).otherwise(F.lit(2)).alias("_order"),
        F.struct(disc_day.alias("day"), (-F.col("visit_id")).alias("neg_id")).alias("_disc"),
        F.lit(None).cast("bigint").alias("_visit"),
        F.lit(None).cast("date").alias("_adm"),
    )
    discharges = discharges.withColumn("_block", F.floor(F.col("_t") / block_days)).withColumn(
        "_block", F.explode(F.array(F.col("_block"), F.col("_block") + 1))
    )
    adm_day = epoch_day("admission_date")
    admissions = eligible.select(
        "patient_id",
        adm_day.alias("_t"),
        F.lit(1).alias("_order"),
        F.lit(None).cast("struct<day:int,neg_id:bigint>").alias("_disc"),
        F.col("visit_id").alias("_visit"),
        F.col("admission_date").alias("_adm"),
    ).withColumn("_block", F.floor(F.col("_t") / block_days))
    timeline = discharges.unionByName(admissions)
    w = (
        Window.partitionBy("patient_id", "_block")
        .orderBy("_t", "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = timeline.withColumn("_prev", F.max("_disc").over(w)).where(F.col("_order") == 1)
    return scanned.where(
        F.col("_prev").isNotNull() & ((F.col("_t") - F.col("_prev.day")) <= window_days)
    ).select(
        F.col("_visit").alias("visit_id"),
        "patient_id",
        F.col("_adm").alias("admission_date"),
        (-F.col("_prev.neg_id")).alias("previous_visit_id"),
        (F.col("_t") - F.col("_prev.day")).cast("int").alias("days_since_discharge"),
    )


def readmission_rate_by_hospital(facts: DataFrame, window_days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Share of each hospital's discharges followed by a readmission of the patient within `window_days`.

    Counts visits with a known patient and dates, by the visit's hospital name (NULL is a group). A later
    admission on the day of discharge counts, unless the stay itself began that day. As in
    readmissions_within_30_days, a patient's timeline is scanned in blocks: every admission is also
    copied to the block before its own, and the nearest one at or after each discharge decides.
    Columns: hospital, discharges, readmissions, readmission_pct (0-100, 1 place).
    """
    length = window_days + 1
    admitted, left = epoch_day(key_to_date("admission_date")), epoch_day(key_to_date("discharge_date"))
    stays = facts.where("patient_id IS NOT NULL").select("patient_id", "hospital", admitted.alias("_in"), left.alias("_out"))
    stays = stays.where("_out >= _in")
    block = F.floor(F.col("_t") / length)
    discharges = stays.withColumn("_t", F.expr("IF(_out > _in, _out, _out + 1)")).select(
        "patient_id", "hospital", "_t", "_out", F.lit(None).cast("int").alias("_next"), block.alias("_block")
    )
    admissions = stays.select("patient_id", F.col("_in").alias("_t")).distinct().select(
        "patient_id", F.lit(None).cast("string").alias("hospital"), "_t", F.lit(None).cast("int").alias("_out"),
        F.col("_t").alias("_next"), F.explode(F.array(block, block - 1)).alias("_block"),
    )
    back = Window.partitionBy("patient_id", "_block").orderBy(F.desc("_t"), F.desc_nulls_last("_next"))
    nearest = F.min("_next").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = discharges.unionByName(admissions).withColumn("_nearest", nearest).where("_out IS NOT NULL")
    return (
        scanned.groupBy("hospital")
        .agg(F.count(F.lit(1)).alias("discharges"), F.count_if(F.col("_nearest") - F.col("_out") <= window_days).alias("readmissions"))
        .select(
            "hospital",
            "discharges",
            "readmissions",
            half_away_ratio("100 * readmissions", "discharges", 1, "decimal(4,1)").alias("readmission_pct"),
        )
    )


def doctor_monthly_workload(visits: DataFrame, rx: DataFrame) -> DataFrame:
    """Per doctor and month: visits admitted, distinct patients and prescriptions written."""
    v = (
        visits.where(F.col("doctor_id").isNotNull() & F.col("admission_date").isNotNull())
        .select("doctor_id", "patient_id", F.floor(F.col("admission_date") / 100).alias("_ym"))
        .groupBy("doctor_id", "_ym")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients"))
    )
    r = (
        rx.where(F.col("doctor_id").isNotNull() & F.col("prescribed_date").isNotNull())
        .groupBy("doctor_id", F.floor(F.col("prescribed_date") / 100).alias("_ym"))
        .agg(F.count(F.lit(1)).alias("prescriptions"))
    )
    return v.join(r, ["doctor_id", "_ym"], "full").select(
        "doctor_id",
        F.floor(F.col("_ym") / 100).cast("int").alias("year"),
        (F.col("_ym") % 100).cast("int").alias("month"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce("prescriptions", F.lit(0)).cast("bigint").alias("prescriptions"),
    )


def medication_spend_by_month(rx: DataFrame, medications: DataFrame) -> DataFrame:
    """Prescriptions and cost per (year, month, medication category).

    Prescriptions are first reduced per (month, medication_id); only that
    small result meets the medication lookup.
    """
    per_med = (
        rx.where(F.col("prescribed_date").isNotNull())
        .groupBy(F.floor(F.col("prescribed_date") / 100).alias("_ym"), "medication_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_cost").alias("_cost"))
    )
    m = medications.select(F.col("medication_id").alias("_m_id"), "category")
    return (
        per_med.join(m, per_med["medication_id"] == m["_m_id"], "left")
        .groupBy("_ym", "category")
        .agg(
            F.sum("_n").cast("bigint").alias("prescriptions"),
            F.sum("_cost").cast("decimal(22,2)").alias("total_cost"),
        )
        .select(
            F.floor(F.col("_ym") / 100).cast("int").alias("year"),
            (F.col("_ym") % 100).cast("int").alias("month"),
            "category",
            "prescriptions",
            "total_cost",
        )
    )


def insurer_age_mix(patients: DataFrame) -> DataFrame:
    """Patients per primary insurer (NULL: uninsured) and age band."""
    return patients.groupBy("primary_insur_prov", "age_group").agg(F.count(F.lit(1)).alias("patients"))


def prescription_cost_by_specialty(rx: DataFrame, doctors: DataFrame) -> DataFrame:
    """Prescriptions, cost and distinct patients per prescribing doctor's specialty."""
    per_pair = (
        rx.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_cost").alias("_cost"))
    )
    d = doctors.select(F.col("doctor_id").alias("_d_id"), "specialty")
    return (
        per_pair.join(d, per_pair["doctor_id"] == d["_d_id"], "inner")
        .groupBy("specialty")
        .agg(
            F.sum("_n").cast("bigint").alias("prescriptions"),
            F.sum("_cost").cast("decimal(22,2)").alias("total_cost"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def daily_census_by_hospital(visits: DataFrame) -> DataFrame:
    """Visits in house per (hospital name, day), admission to discharge inclusive.

    A visit with a NULL or earlier discharge counts on its admission day only.
    """
    adm = key_to_date("admission_date")
    dis = key_to_date("discharge_date")
    stays = visits.where(F.col("admission_date").isNotNull()).select(
        "hospital",
        adm.alias("_start"),
        F.when(dis.isNotNull() & (dis >= adm), dis).otherwise(adm).alias("_end"),
    )
    return occupancy_by_day(stays, "hospital", "_start", "_end", "census_date", "visits_in_house")


def bed_occupancy_by_month(census: DataFrame, hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Mean daily census per hospital name and month, and the share of its beds that this fills.

    Days with nobody in house count as 0. A hospital's capacity is its greatest known bed count;
    hospitals of one name add up. Without a known capacity above 0 there is no occupancy.
    """
    capacity = beds.groupBy("hospital_id").agg(F.max("bed_count").alias("_beds"))
    by_name = (
        hospitals.where("hospital_name IS NOT NULL")
        .join(capacity, "hospital_id")
        .groupBy(F.col("hospital_name").alias("hospital"))
        .agg(F.sum("_beds").cast("bigint").alias("beds"))
    )
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return (
        census.groupBy("hospital", F.year("census_date").alias("year"), F.month("census_date").alias("month"))
        .agg(F.sum("visits_in_house").alias("_sum"))
        .withColumn("mean_census", F.col("_sum") / days)
        .join(by_name, "hospital", "left")
        .select("hospital", "year", "month", "mean_census", "beds",
                F.when(F.col("beds") > 0, F.col("mean_census") / F.col("beds")).alias("occupancy"))
    )


def visits_without_coverage(visits: DataFrame, policies: DataFrame, procedures: DataFrame) -> DataFrame:
    """Visits billed to an insurer with which the patient holds no policy, with the amount at stake.

    Policies carry no dates, so one covers visits of any date.
    """
    pair = ["patient_id", "insurance_provider_id"]
    held = policies.dropna(subset=pair).select(pair)
    insured = held.select("patient_id").distinct().withColumn("_insured", F.lit(True))
    charges = procedures.where("procedure_id IS NOT NULL").select("procedure_id", "procedure_charge")
    return (
        visits.dropna(subset=pair)
        .join(held, pair, "left_anti")
        .join(insured, "patient_id", "left")
        .join(charges, "procedure_id", "left")
        .select("visit_id", *pair, "admission_date",
                F.coalesce("procedure_charge", F.lit(0)).cast("decimal(12,2)").alias("billing_amount"),
                F.coalesce("_insured", F.lit(False)).alias("has_other_policy"))
    )


def approx_unique_patients_by_doctor(visits: DataFrame) -> DataFrame:
    """Visits (exact) and approximate distinct patients per doctor."""
    v = visits.where(F.col("doctor_id").isNotNull()).select("doctor_id", "patient_id")
    return approx_distinct_by_group(
        v, "doctor_id", "patient_id", "patients", extra_aggs=[F.count(F.lit(1)).alias("visits")]
    ).select("doctor_id", "visits", "patients")


def length_of_stay_quantiles_by_hospital(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visits and approximate median and 90th percentile of stay per hospital name.

    percentile_approx keeps a mergeable sketch per group, so the hot hospital
    is summarized on the map side; its rank error is at most n / accuracy.
    """
    return (
        visits.where(F.col("length_of_stay").isNotNull())
        .groupBy("hospital")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "hospital",
            "visits",
            F.col("_q")[0].cast("int").alias("p50_stay"),
            F.col("_q")[1].cast("int").alias("p90_stay"),
        )
    )


__all__ = [
    "approx_unique_patients_by_doctor",
    "bed_occupancy_by_month",
    "daily_census_by_hospital",
    "doctor_monthly_workload",
    "insurer_age_mix",
    "length_of_stay_quantiles_by_hospital",
    "medication_spend_by_month",
    "patient_activity_summary",
    "prescription_cost_by_specialty",
    "readmission_rate_by_hospital",
    "readmissions_within_30_days",
    "visits_without_coverage",
]


def co_prescribed_medications(prescriptions: DataFrame) -> DataFrame:
    """Pairs of medications that a patient receives both of, and how much more often than by chance (lift above 1).

    Patients with the same medications are counted together, so a common combination is paired
    once. A pair is made only where it is part of the result.
    """
    received = prescriptions.dropna(subset=["patient_id", "medication_id"]).select("patient_id", "medication_id").distinct()
    alone = received.groupBy("medication_id").agg(F.count(F.lit(1)).alias("n"))
    lists = received.groupBy("patient_id").agg(F.sort_array(F.collect_list("medication_id")).alias("_list"))
    lists = lists.groupBy("_list").agg(F.min("patient_id").alias("_id"), F.count(F.lit(1)).alias("_n"))
    members = lists.where(F.size("_list") > 1).select("_id", "_n", F.explode("_list").alias("medication_a"))
    others = members.select("_id", F.col("medication_a").alias("medication_b"))
    both = (
        members.join(others, "_id").where("medication_a < medication_b")
        .groupBy("medication_a", "medication_b").agg(F.sum("_n").alias("patients_both"))
    )
    for side in ("a", "b"):
        both = both.join(alone.toDF(f"medication_{side}", f"patients_{side}"), f"medication_{side}")
    patients = received.select(F.count_distinct("patient_id")).scalar().cast("double")
    lift = F.col("patients_both") * patients / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return both.select("medication_a", "medication_b", "patients_both", "patients_a", "patients_b", lift.alias("lift"))
