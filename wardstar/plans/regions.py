"""Jobs over the places of hospitals: billing by region, and visits released for research."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import age_band, age_completed_years

#: Levels of the billing report by `grouping_id` of (state_id, city_id, hospital_id).
LEVELS = {0: "hospital", 1: "city", 3: "state", 7: "total"}


def hospital_places(hospitals: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each hospital with its city and state; an unknown one leaves itself and all wider ones NULL."""
    a = addresses.select("address_id", F.col("city_id").alias("_city"))
    c = cities.select("city_id", "city_name", F.col("state_id").alias("_state"))
    s = states.select("state_id", "state_name")
    return (
        hospitals.where("hospital_id IS NOT NULL")
        .select("hospital_id", "hospital_name", "address_id")
        .join(a, "address_id", "left")
        .join(c, F.col("_city") == c["city_id"], "left")
        .join(s, F.col("_state") == s["state_id"], "left")
        .select("hospital_id", "hospital_name", "city_id", "city_name", "state_id", "state_name")
    )


def regional_billing(visits: DataFrame, procedures: DataFrame, places: DataFrame) -> DataFrame:
    """Visits, distinct patients and billing per hospital, city and state, and in total.

    Unknown places form groups of their own, so that every level adds up to the total, which
    is there even without visits. Visits are first reduced to one row per patient and
    hospital; only those are counted on four levels.
    """
    ids, names = ["state_id", "city_id", "hospital_id"], ["state_name", "city_name", "hospital_name"]
    charges = procedures.where("procedure_id IS NOT NULL").select("procedure_id", "procedure_charge")
    per_patient = (
        visits.select("hospital_id", "patient_id", "procedure_id")
        .join(charges, "procedure_id", "left")
        .groupBy("hospital_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("procedure_charge").alias("billed"))
        .withColumnRenamed("hospital_id", "_hospital")
        .join(places, F.col("_hospital") == places["hospital_id"], "left")
    )
    rolled = per_patient.rollup(*ids).agg(
        F.grouping_id().alias("_level"),
        F.sum("visits").alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("billed").alias("billed"),
        *[F.max(name).alias(name) for name in names],
    )
    level, name = F.lit(None).cast("string"), F.lit(None).cast("string")
    for number, label in LEVELS.items():
        here = F.col("_level") == number
        level = F.when(here, F.lit(label)).otherwise(level)
        name = F.when(here, F.col(f"{label}_name")).otherwise(name) if label != "total" else name
    total = visits.sparkSession.range(1).select(F.lit("total").alias("level"))
    return (
        rolled.select(level.alias("level"), *ids, name.alias("name"), "visits", "patients", "billed")
        .join(total, "level", "full")
        .select(
            "level", *ids, "name",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
            F.coalesce("billed", F.lit(0)).cast("decimal(22,2)").alias("total_billed"),
        )
    )


def research_visits(
    visits: DataFrame, patients: DataFrame, procedures: DataFrame, places: DataFrame, secret: str, min_patients: int = 5
) -> DataFrame:
    """Visits without names, ids, exact dates or free text, for research.

    Only visits whose year, age group, sex and state are shared by at least `min_patients`
    patients are released; NULL counts as a value there. `person` tells the visits of one
    patient apart from others', and can't be computed from a patient_id without `secret`.
    """
    p = patients.where("patient_id IS NOT NULL").select("patient_id", "dob", "sex")
    c = procedures.where("procedure_id IS NOT NULL").select("procedure_id", "medical_category")
    s = places.select("hospital_id", F.col("state_name").alias("hospital_state"))
    candidates = (
        visits.where("admission_date IS NOT NULL")
        .join(p, "patient_id")
        .join(c, "procedure_id", "left")
        .join(s, "hospital_id", "left")
        .select(
            "patient_id",
            F.year("admission_date").alias("admission_year"),
            F.when(F.col("dob") <= F.col("admission_date"), age_band(age_completed_years("dob", F.col("admission_date")))).alias("age_group"),
            "sex", "hospital_state", "medical_category",
            F.datediff("discharge_date", "admission_date").cast("int").alias("length_of_stay"),
        )
    )
    traits = ["admission_year", "age_group", "sex", "hospital_state"]
    common = candidates.groupBy(*[F.col(t).alias(f"_{t}") for t in traits]).agg(F.count_distinct("patient_id").alias("_patients"))
    common = common.where(F.col("_patients") >= min_patients)
    shared = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits]
    # The key is hashed in twice, so that a digest can't be continued to another patient's.
    inner = F.sha2(F.concat(F.lit(secret), F.col("patient_id").cast("string")), 256)
    person = F.sha2(F.concat(F.lit(secret), inner), 256)
    return candidates.join(common, shared, "left_semi").select(person.alias("person"), *traits, "medical_category", "length_of_stay")
