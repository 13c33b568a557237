"""One job per named query: each takes (spark, source_dir) and returns a DataFrame.

`source_dir` holds the raw hospital extracts and the captured patient-event
topic, one Parquet dataset per table (`<source_dir>/<table>.parquet`). Jobs
that write output (raw layers, exports, the lake, the warehouse refresh, the
event stream) write under a fresh folder of the session's shared
`spark.checkpoint.dir`, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans import analytics, events, histories, lake, marts, quality, regions, reports, warehouse
from wardstar.plans.model import Warehouse
from wardstar.sources.extracts import read_messages
from wardstar.sources.layers import job_dir, write_tables
from wardstar.sources.layers import publish as publish_layer
from wardstar.sources.schemas import FOREIGN_KEYS, RAW_TABLES, STATES
from wardstar.streaming import alerts, ingest, publish


def _without_diagnoses(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse for jobs that make no use of a visit's free text, which is then not read."""
    return Warehouse(spark, source_dir, unread={"hospital_visits": ["diagnosis"]})


# ---------------------------------------------------------------- staging


def _stg(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Warehouse(spark, source_dir).stg(table)

    job.__name__ = f"stg_{table}"
    job.__doc__ = f"Staged {table}: cleaned, one row per key."
    return job


stg_states = _stg("states")
stg_cities = _stg("cities")
stg_addresses = _stg("addresses")
stg_hospitals = _stg("hospitals")
stg_doctors = _stg("doctors")
stg_medications = _stg("medications")
stg_procedures = _stg("procedures")
stg_insurance_providers = _stg("insurance_providers")
stg_patients = _stg("patients")
stg_patient_insurance = _stg("patient_insurance")
stg_prescriptions = _stg("prescriptions")
stg_hospital_visits = _stg("hospital_visits")

# ---------------------------------------------------------------- marts


def _checked_calendar(spark: SparkSession, source_dir: str, style: str) -> DataFrame:
    """Write the calendar in full as a new published version, with a report of dates it does not cover."""
    w = Warehouse(spark, source_dir)
    root = job_dir(spark, f"dim_date_{style}")
    outside = marts.calendar_coverage(w.stg("hospital_visits"), w.stg("prescriptions"))
    written = write_tables(
        {"dim_date": (marts.dim_date(spark, style=style), f"{root}/dim_date"),
         "calendar_coverage": (outside, f"{root}/calendar_coverage")}
    )
    publish_layer(spark, root, written)
    return spark.read.parquet(written["dim_date"])


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar 2010-2029; visit and prescription dates outside it are written to a coverage report."""
    return _checked_calendar(spark, source_dir, "full")


def dim_date_short_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar with three-letter labels and Sunday-based weekdays, with the same coverage report."""
    return _checked_calendar(spark, source_dir, "short")


def dim_medication(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_medication()


def dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_procedure()


def dim_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_doctor()


def dim_patient(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Patients with their age on `as_of` (today if None)."""
    return Warehouse(spark, source_dir, as_of=as_of).dim_patient()


def dim_patient_calendar_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_patient(age_mode="calendar")


def fact_prescription(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_prescription()


def fact_hospital_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_hospital_visit()


# ---------------------------------------------------------------- reports


def avg_stay_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_stay_by_hospital(_without_diagnoses(spark, source_dir).fact_hospital_visit())


def billing_by_insurer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.billing_by_insurer(_without_diagnoses(spark, source_dir).fact_hospital_visit())


def top_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.top_medications(w.fact_prescription(), w.dim_medication())


def diagnoses_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.diagnoses_by_age_group(w.fact_hospital_visit(), w.dim_patient())


def monthly_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return reports.monthly_admissions(w.fact_hospital_visit(), w.dim_date())


def top_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return reports.top_doctors(w.fact_hospital_visit(), w.dim_doctor())


def repeat_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return reports.repeat_patients(w.fact_hospital_visit(), w.dim_patient())


def revenue_by_procedure_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return reports.revenue_by_procedure_category(w.fact_hospital_visit(), w.dim_procedure())


def refill_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return reports.refill_rate_by_category(w.fact_prescription(), w.dim_medication())


def quarterly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return reports.quarterly_billing(w.fact_hospital_visit(), w.dim_date())


# ---------------------------------------------------------------- analytics


def patient_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return analytics.patient_activity_summary(
        w.stg("patients"), w.fact_hospital_visit(), w.fact_prescription(), w.stored_events(payload=False)
    )


def readmissions_within_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.readmissions_within_30_days(_without_diagnoses(spark, source_dir).stg("hospital_visits"))


def readmission_rate_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each hospital's discharges followed by a readmission within 30 days."""
    w = _without_diagnoses(spark, source_dir)
    return analytics.readmission_rate_by_hospital(w.fact_hospital_visit())


def doctor_monthly_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return analytics.doctor_monthly_workload(w.fact_hospital_visit(), w.fact_prescription())


def medication_spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.medication_spend_by_month(w.fact_prescription(), w.dim_medication())


def co_prescribed_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.co_prescribed_medications(Warehouse(spark, source_dir).stg("prescriptions"))


def insurer_age_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.insurer_age_mix(Warehouse(spark, source_dir).dim_patient())


def prescription_cost_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return analytics.prescription_cost_by_specialty(w.fact_prescription(), w.dim_doctor())


def daily_census_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_census_by_hospital(_without_diagnoses(spark, source_dir).fact_hospital_visit())


def approx_unique_patients_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_unique_patients_by_doctor(_without_diagnoses(spark, source_dir).stg("hospital_visits"))


def length_of_stay_quantiles_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.length_of_stay_quantiles_by_hospital(_without_diagnoses(spark, source_dir).fact_hospital_visit())


def bed_occupancy_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean census and bed occupancy per hospital and month; bed counts come from `hospital_beds.parquet`."""
    w = _without_diagnoses(spark, source_dir)
    beds = spark.read.schema("hospital_id bigint, bed_count int").parquet(f"{source_dir}/hospital_beds.parquet")
    census = analytics.daily_census_by_hospital(w.fact_hospital_visit())
    return analytics.bed_occupancy_by_month(census, w.stg("hospitals"), beds)


def visits_without_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return analytics.visits_without_coverage(w.stg("hospital_visits"), w.stg("patient_insurance"), w.stg("procedures"))


def _hospital_places(w: Warehouse) -> DataFrame:
    return regions.hospital_places(w.stg("hospitals"), w.stg("addresses"), w.stg("cities"), w.stg("states"))


def regional_billing_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return regions.regional_billing(w.stg("hospital_visits"), w.stg("procedures"), _hospital_places(w))


def release_research_visits(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Visits released for research. Without a `secret`, a new one makes persons differ from those of every other release."""
    w = _without_diagnoses(spark, source_dir)
    return regions.research_visits(
        w.stg("hospital_visits"), w.stg("patients"), w.stg("procedures"), _hospital_places(w), secret or secrets.token_hex(32)
    )


def inpatient_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.inpatient_episodes(_without_diagnoses(spark, source_dir).stg("hospital_visits"))


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return histories.patient_timeline(
        w.stg("hospital_visits"), w.stg("prescriptions"), w.stg("medications"), w.stored_events(payload=False)
    )


def abnormal_lab_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.abnormal_lab_followups(Warehouse(spark, source_dir).typed_events("lab_result"))


# ---------------------------------------------------------------- quality


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_key_violations(Warehouse(spark, source_dir).raw_tables())


def null_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_key_violations(Warehouse(spark, source_dir).raw_tables())


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values without a parent row; columns behind a table's last key are not read."""
    unread = {}
    for name, spec in RAW_TABLES.items():
        keys = {*spec.key, *STATES.key, *[fk.column for fk in FOREIGN_KEYS if fk.child == name]}
        last = max(k for k, column in enumerate(spec.column_names) if column in keys)
        unread[name] = spec.column_names[last + 1 :]
    return quality.orphan_foreign_keys(Warehouse(spark, source_dir, unread=unread).staged_tables())


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.unaccepted_values(w.stg("patients"), w.dim_patient())


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract violations of the staged tables; staging is published only when there are none."""
    w = Warehouse(spark, source_dir)
    root = job_dir(spark, "contract_violations")
    staged_locs = write_tables({name: (df, f"{root}/staging/{name}") for name, df in w.staged_tables().items()})
    staged = {name: spark.read.parquet(loc) for name, loc in staged_locs.items()}
    violations_loc = f"{root}/violations"
    quality.contract_violations(staged).write.parquet(violations_loc)
    found = spark.read.parquet(violations_loc)
    if found.limit(1).count() == 0:
        publish_layer(spark, f"{root}/published", staged_locs)
    return found


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of patients, visits and prescriptions in the raw, staging and analytics layers.

    Only the six staged and analytics tables are written, the latter from the former, and
    counted from their files.
    """
    w, root = Warehouse(spark, source_dir), job_dir(spark, "layer_row_counts")

    def written(tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        paths = write_tables({name: (df, f"{root}/{layer}/{name}") for name, df in tables.items()})
        return {name: spark.read.parquet(path) for name, path in paths.items()}

    staged = written({name: w.stg(name) for name in ("patients", "hospital_visits", "prescriptions")}, "staging")
    built = warehouse.build_marts(spark, {**w.staged_tables(), **staged}, None)
    built = written({name: built[name] for name in ("dim_patient", "fact_hospital_visit", "fact_prescription")}, "analytics")
    return quality.layer_row_counts(
        {
            "raw.patients": w.raw("patients"),
            "staging.patients": staged["patients"],
            "analytics.patient_dim": built["dim_patient"],
            "raw.hospital_visits": w.raw("hospital_visits"),
            "staging.hospital_visits": staged["hospital_visits"],
            "analytics.hospital_visit_fact": built["fact_hospital_visit"],
            "raw.prescriptions": w.raw("prescriptions"),
            "staging.prescriptions": staged["prescriptions"],
            "analytics.prescription_fact": built["fact_prescription"],
        }
    )


def raw_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded for the three large extracts, counted from the loaded raw layer."""
    raw_root = f"{job_dir(spark, 'raw_load_counts')}/raw"
    warehouse.load_raw_layer(spark, source_dir, raw_root, tables=["patients", "hospital_visits", "prescriptions"])
    loaded = warehouse.published_raw(spark, raw_root)
    return quality.layer_row_counts({f"raw.{t}": loaded[t] for t in ("patients", "hospital_visits", "prescriptions")})


def data_quality_suite(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """The 60 declared tests over staging and marts, built and written first.

    With `raise_on_failure`, a failed test raises DataTestsFailed, so that a scheduled run stops there.
    """
    w = Warehouse(spark, source_dir)
    root = job_dir(spark, "data_quality_suite")
    staged, built, _, _ = warehouse.build_layers(spark, w.raw_tables(), root)
    models = {f"stg_{n}": df for n, df in staged.items()}
    models.update(built)
    written = write_tables({"tests": (quality.quality_suite(models), f"{root}/tests")})
    tests = spark.read.parquet(written["tests"])
    failed = tests.where("NOT passed").count() if raise_on_failure else 0
    if failed:
        raise warehouse.DataTestsFailed(f"{failed} data tests failed (results in {written['tests']})")
    return tests


# ---------------------------------------------------------------- jobs with outputs


def load_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.load_raw_layer(spark, source_dir, f"{job_dir(spark, 'load_raw_layer')}/raw")


def export_raw_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return warehouse.export_raw_extracts(spark, w.raw_tables(), job_dir(spark, "export_raw_extracts"))


def infer_extract_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports the raw extracts as CSV and shows where the types that their values suggest differ from the declared ones."""
    root = job_dir(spark, "infer_extract_schemas")
    warehouse.export_raw_extracts(spark, Warehouse(spark, source_dir).raw_tables(), root)
    return warehouse.inferred_schemas(spark, root)


def publish_catalog(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Staging as views and the star schema as tables of the catalog, for analysts to query by name."""
    return warehouse.publish_catalog(
        spark, Warehouse(spark, source_dir).raw_tables(), job_dir(spark, "publish_catalog"), as_of
    )


def _derby_url(root: str) -> str:
    return f"jdbc:derby:{root}/summary_db;create=true"


def refresh_lake(spark: SparkSession, source_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Enriched visits partitioned by month, and their summary in a relational database.

    Without `jdbc_url` that is an embedded database, which only a local session can use.
    """
    root = job_dir(spark, "refresh_lake")
    w = Warehouse(spark, source_dir)
    return lake.refresh_lake(spark, w.raw_tables(), f"{root}/lake", jdbc_url or _derby_url(root))


def visits_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return lake.visits_enriched(
        w.raw("hospital_visits"), w.raw("patients"), w.raw("doctors"), w.raw("hospitals"), w.raw("procedures")
    )


def monthly_hospital_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.monthly_hospital_summary(visits_enriched(spark, source_dir))


def lake_month_visits(spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Build the lake, then read back one admission month, the most recent if none is given (partition-pruned)."""
    root = job_dir(spark, "lake_month_visits")
    w = Warehouse(spark, source_dir)
    lake.refresh_lake(spark, w.raw_tables(), f"{root}/lake")
    if year is not None and month is not None:
        return lake.read_lake_month(spark, f"{root}/lake", year, month)
    visits = lake.read_visits(spark, f"{root}/lake")
    latest = visits.agg(F.max(F.struct(*lake.PARTITION_COLUMNS)).alias("month")).first()["month"]
    return lake.read_lake_month(spark, f"{root}/lake", *(latest or (None, None)))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh; on failing data tests the run stops before publication and still reports its counts."""
    root = job_dir(spark, "refresh_warehouse")
    result = warehouse.refresh_warehouse(spark, source_dir, f"{root}/warehouse", raise_on_failure=False)
    return result.row_counts


# ---------------------------------------------------------------- events (batch)


def decode_patient_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.valid_events(read_messages(spark, source_dir))


def stored_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.stored_counts(Warehouse(spark, source_dir).stored_events(payload=False))


def admission_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).typed_events("admission")


def lab_result_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).typed_events("lab_result")


def vital_sign_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).typed_events("vital_sign")


def duplicate_event_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.duplicate_deliveries(Warehouse(spark, source_dir).valid_events())


def event_lateness_stats(spark: SparkSession, source_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    return events.lateness_stats(Warehouse(spark, source_dir).stored_events(payload=False), threshold_s)


def daily_admissions_serving(spark: SparkSession, source_dir: str, loaded_until: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """Admissions per day and type: the warehouse's up to `loaded_until`, its last load, then those of the event stream."""
    streamed = ingest.read_daily_admissions(spark, _ingest(spark, source_dir, "daily_admissions_serving"))
    return events.serve_daily_admissions(_without_diagnoses(spark, source_dir).stg("hospital_visits"), streamed, loaded_until)


def events_for_unknown_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return events.events_for_unknown_patients(w.stored_events(payload=False), w.stg("patients"))


def abnormal_lab_rate_by_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.abnormal_lab_rate(Warehouse(spark, source_dir).typed_events("lab_result"))


def lab_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.lab_flag_mismatches(Warehouse(spark, source_dir).typed_events("lab_result"))


def lab_results_during_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _without_diagnoses(spark, source_dir)
    return events.labs_during_stay(w.typed_events("lab_result"), w.stg("hospital_visits"))


def abnormal_labs_during_stay_by_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results taken during stays, and the abnormal share, per hospital name."""
    w = _without_diagnoses(spark, source_dir)
    return events.abnormal_labs_during_stay_by_hospital(
        w.typed_events("lab_result"), w.fact_hospital_visit()
    )


def events_during_stay_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored events per type that fall within a stay of the patient, per hospital name."""
    w = _without_diagnoses(spark, source_dir)
    return events.events_during_stay_by_type(w.stored_events(payload=False), w.fact_hospital_visit())


def approx_distinct_event_patients_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.distinct_patients_by_day(Warehouse(spark, source_dir).stored_events(payload=False))


def top_event_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.top_patients(Warehouse(spark, source_dir).stored_events(payload=False))


# ---------------------------------------------------------------- events (stream)


def _ingest(spark: SparkSession, source_dir: str, job: str) -> ingest.EventTables:
    root = job_dir(spark, job)
    # As a pattern, the path takes a topic that is one file as well as a folder of files.
    tables = ingest.EventTables(f"{root}/tables")
    stream = ingest.file_message_stream(spark, f"{source_dir.rstrip('/')}/patient_event_messages.parque[t]")
    ingest.drain(stream, tables, f"{root}/checkpoint")
    return tables


def ingest_patient_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the topic into the insert-only event table (bounded drain) and return the table."""
    return ingest.read_stored_events(spark, _ingest(spark, source_dir, "ingest_patient_events"))


def rejected_event_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine the ingestion stream writes for messages it cannot store."""
    return ingest.read_quarantine(spark, _ingest(spark, source_dir, "rejected_event_messages"))


def running_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.read_consumed_counts(spark, _ingest(spark, source_dir, "running_event_counts"))


def hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.read_hourly_counts(spark, _ingest(spark, source_dir, "hourly_event_counts"))


def latest_vitals_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.read_latest_vitals(spark, _ingest(spark, source_dir, "latest_vitals_per_patient"))


def low_oxygen_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of low oxygen saturation per patient, from a stream over the ingested events."""
    tables = _ingest(spark, source_dir, "low_oxygen_alerts")
    alerts.refresh_low_oxygen(spark, tables, f"{tables.root}/low_oxygen")
    return alerts.read_low_oxygen_alerts(spark, f"{tables.root}/low_oxygen")


def patient_vitals_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.read_vitals_hourly(spark, _ingest(spark, source_dir, "patient_vitals_hourly"))


def optimize_event_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the topic, rewrite the event table for reading by type, patient or day, and count what it holds."""
    tables = _ingest(spark, source_dir, "optimize_event_table")
    ingest.optimize_events(spark, tables)
    return events.daily_counts(ingest.read_event_table(spark, tables))


def publish_patient_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the topic, publish every stored event once to a file sink, return what was published."""
    tables = _ingest(spark, source_dir, "publish_patient_events")
    out = f"{tables.root}/published"
    publish.publish_to_files(ingest.read_stored_events(spark, tables), out)
    return spark.read.parquet(out)

