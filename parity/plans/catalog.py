"""Named checks over a folder of migration tables.

Each function takes a Spark session and the folder holding the tables (one Parquet
dataset per table, ``<folder>/<table>.parquet``) and returns a DataFrame. Together they
cover one migration project end to end:

* patients  -> patients_loaded   (warehouse load under mapping PAT_S2T)
* listings_landed -> listings    (typing of landed extracts under mapping LST_L2W)
* indicators -> indicators_loaded (like-for-like copy of a wide table)
* run_history                    (verdicts of past suite runs)

plus the specification tables mapping_rules, mapping_columns, quality_rules and the
lookup state_codes. Jobs (names ending in ``_job``) also write evidence and history
under the session's work folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.columns import col
from parity.functions.labels import key_label as render_key_label
from parity.operators import compare, fingerprint, history, profile, quality, schema, shape
from parity.operators.compare import KeyedDiff
from parity.operators.mapping import (
    expected_target,
    load_mapping,
    map_resolve_types as resolve_rule_types,
    map_target_projection as project_target,
    typed_landing,
    unparseable_flags,
)
from parity.plans import jobs
from parity.sources.readers import exclude_columns, read, sql_dataset as run_sql_dataset
from parity.sources.spec import DatasetSpec
from parity.sources.sinks import RunContext, sample_extract, write_evidence, written_evidence

PATIENT_KEY = ["id"]
INDICATOR_KEY = ["CountryCode", "IndicatorCode"]
LISTING_KEY = ["id"]
PATIENT_MAPPING = "PAT_S2T"
LISTING_MAPPING = "LST_L2W"
QUALITY_TABLES = ("patients", "patients_loaded", "listings", "listings_landed", "indicators")
LISTING_NUMERIC = ["rooms", "bedrooms", "bathrooms", "price", "surface_total", "surface_covered", "lat", "lon"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_spec(folder: str, name: str, **options) -> DatasetSpec:
    """The spec of one table of the folder, as a suite case would give it."""
    return DatasetSpec(format="parquet", path=f"{folder.rstrip('/')}/{name}.parquet", **options)


def side(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """One side of a check, read by its spec (format, path, exclusions, filter)."""
    return read(spark, table_spec(folder, name, **options))


def _mapping(spark, folder, mapping_id):
    return load_mapping(table(spark, folder, "mapping_rules"), table(spark, folder, "mapping_columns"), mapping_id)


# ----------------------------------------------------------------- patients
def patient_expected(spark: SparkSession, folder: str) -> DataFrame:
    """patients transformed by PAT_S2T: the rows patients_loaded should hold."""
    m = _mapping(spark, folder, PATIENT_MAPPING)
    return expected_target(table(spark, folder, "patients"), m, {"state_codes": table(spark, folder, "state_codes")})


def map_expected_target(spark: SparkSession, folder: str) -> DataFrame:
    """Expected patients_loaded rows built from patients by mapping PAT_S2T."""
    return patient_expected(spark, folder)


def map_target_projection(spark: SparkSession, folder: str) -> DataFrame:
    """patients_loaded narrowed to the columns PAT_S2T compares (audit columns leave)."""
    return project_target(table(spark, folder, "patients_loaded"), _mapping(spark, folder, PATIENT_MAPPING))


def map_resolve_types(spark: SparkSession, folder: str) -> DataFrame:
    """Declared source and target types attached to every mapping rule."""
    return resolve_rule_types(table(spark, folder, "mapping_rules"), table(spark, folder, "mapping_columns"))


def patient_mapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that patients_loaded is patients transformed by PAT_S2T (content counters)."""
    m = _mapping(spark, folder, PATIENT_MAPPING)
    return jobs.mapping_check(
        spark,
        table(spark, folder, "patients"),
        table(spark, folder, "patients_loaded"),
        m,
        PATIENT_KEY,
        {"state_codes": table(spark, folder, "state_codes")},
        case_name="patient_mapping_job",
    ).result


def latest_loaded_patients(loaded: DataFrame) -> DataFrame:
    """One row per id: the latest load_ts, ties to the larger batch_id, then the first row by all columns.

    A single ``min`` over a struct that leads with the negated load time and batch id
    picks the winner per id in one pre-combined aggregate.
    """
    rest = [c for c in loaded.columns if c not in ("id", "load_ts", "batch_id")]
    rank = F.struct(
        (-F.unix_micros("load_ts")).alias("_t"),
        (-F.col("batch_id")).alias("_b"),
        *[col(c) for c in rest],
        F.col("load_ts"),
        F.col("batch_id"),
    )
    best = loaded.groupBy("id").agg(F.min(rank).alias("_r"))
    return best.select(*[F.col("id") if c == "id" else F.col("_r")[c].alias(c) for c in loaded.columns])


def latest_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """patients (mapped) against the latest delivered version of each loaded patient."""
    m = _mapping(spark, folder, PATIENT_MAPPING)
    latest = latest_loaded_patients(table(spark, folder, "patients_loaded"))
    return compare.recon_content(patient_expected(spark, folder), project_target(latest, m), PATIENT_KEY)


def duplicate_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate ids in patients and patients_loaded, each side judged by itself."""
    return jobs.duplicate_check(
        spark, side(spark, folder, "patients"), side(spark, folder, "patients_loaded"), PATIENT_KEY, "duplicate_check_job"
    ).result


def null_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column NULL counts of patients and patients_loaded, paired by name."""
    return jobs.null_check(spark, table_spec(folder, "patients"), table_spec(folder, "patients_loaded"), "null_check_job").result


def recon_column_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of patients and patients_loaded classed as key, compared, source-only or target-only."""
    return compare.recon_column_overlap(table(spark, folder, "patients"), table(spark, folder, "patients_loaded"), PATIENT_KEY)


def recon_source_only(spark: SparkSession, folder: str) -> DataFrame:
    """patients rows whose id is absent from patients_loaded."""
    return compare.recon_source_only(table(spark, folder, "patients"), table(spark, folder, "patients_loaded"), PATIENT_KEY)


def recon_target_only(spark: SparkSession, folder: str) -> DataFrame:
    """patients_loaded rows whose id is absent from patients."""
    return compare.recon_target_only(table(spark, folder, "patients"), table(spark, folder, "patients_loaded"), PATIENT_KEY)


def fp_empty_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values empty after trimming spaces, per string column of patients and patients_loaded."""
    return fingerprint.fp_empty_values(table(spark, folder, "patients"), "source").unionByName(
        fingerprint.fp_empty_values(table(spark, folder, "patients_loaded"), "target")
    )


def fp_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """A collision-safe MD5 of each patients row, next to its id."""
    return fingerprint.fp_row_hash(table(spark, folder, "patients"), ["id"])


def fp_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every patients id found in two or more rows, with its row count."""
    return fingerprint.fp_duplicate_keys(table(spark, folder, "patients"), PATIENT_KEY)


PATIENT_VALUE_COLUMNS = ["GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE", "CITY", "FIRST", "LAST"]
PATIENT_DIFF_COLUMNS = ["STATE", "RACE", "ETHNICITY", "MARITAL", "CITY"]


def fp_duplicate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Up to fifty repeated values per chosen patients column, most frequent first."""
    return fingerprint.fp_duplicate_values(table(spark, folder, "patients"), PATIENT_VALUE_COLUMNS, 50)


def fp_duplicate_values_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in patients but not in patients_loaded (or the reverse), per chosen column."""
    return fingerprint.fp_duplicate_values_diff(
        table(spark, folder, "patients"), table(spark, folder, "patients_loaded"), PATIENT_DIFF_COLUMNS
    )


def sample_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of patients and patients_loaded ordered by id, saved for inspection."""
    s = sample_extract(table(spark, folder, "patients"), PATIENT_KEY, "source", 10)
    t = sample_extract(table(spark, folder, "patients_loaded"), PATIENT_KEY, "target", 10)
    both = s.unionByName(t)
    rows = both.collect()
    result = spark.createDataFrame(rows, "side string, position int, id string, row_json string")
    ctx = RunContext.for_session(spark)
    write_evidence(result, ctx, "sample_extract", "sample_extract_job")
    return result


def project_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """patients without SSN, DRIVERS and PASSPORT (unknown names ignored), columns ordered by name."""
    return exclude_columns(table(spark, folder, "patients"), ["SSN", "DRIVERS", "PASSPORT", "NoSuchColumn"], order_by_name=True)


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """patients filtered by a predicate on SSN, then SSN excluded (original column order kept)."""
    df = table(spark, folder, "patients").where("HEALTHCARE_EXPENSES > 100000 AND SSN LIKE '999-1%'")
    return exclude_columns(df, ["SSN"])


def sql_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A comparison side defined by hand-written SQL over patients registered as ``src``."""
    return run_sql_dataset(
        table(spark, folder, "patients"),
        "src",
        "SELECT id, FIRST, LAST, NVL(PREFIX, '') || ' ' || FIRST || ' ' || LAST AS FULLNAME, BIRTHDATE "
        "FROM src WHERE BIRTHDATE >= DATE '2000-01-01'",
    )


def rule_case_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance query: gender recoded to '1'/'2'/'0' and the first name doubled."""
    return run_sql_dataset(
        table(spark, folder, "patients"),
        "patients",
        "SELECT id, CASE WHEN GENDER = 'M' THEN '1' WHEN GENDER = 'F' THEN '2' ELSE '0' END AS GENDER_CODE, "
        "FIRST || FIRST AS FIRST_TWICE FROM patients",
    )


def rule_string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance query: full names from nullable parts, and upper-cased trimmed cities."""
    return run_sql_dataset(
        table(spark, folder, "patients"),
        "patients",
        "SELECT id, TRIM(NVL(PREFIX, '') || ' ' || NVL(FIRST, '') || ' ' || NVL(LAST, '')) AS FULLNAME, "
        "UPPER(TRIM(CITY)) AS CITY_UPPER FROM patients",
    )


def rule_date_parts(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Acceptance query: patients whose birthday falls on the as-of date's month and day."""
    df = table(spark, folder, "patients")
    return df.where((F.month("BIRTHDATE") == as_of.month) & (F.dayofmonth("BIRTHDATE") == as_of.day)).select(
        "id", "FIRST", "LAST", "BIRTHDATE", "GENDER", "CITY", "STATE", "ZIP"
    )


def rule_cte_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance query: distinct state code and name pairs of patients_loaded that agree with state_codes."""
    table(spark, folder, "state_codes").createOrReplaceTempView("state_codes")
    return run_sql_dataset(
        table(spark, folder, "patients_loaded"),
        "patients_loaded",
        "WITH s AS (SELECT DISTINCT STATE, STATE_NAME FROM patients_loaded) "
        "SELECT s.STATE, s.STATE_NAME, c.STATE_FIPS FROM s JOIN state_codes c ON s.STATE = c.STATE "
        "WHERE s.STATE_NAME = c.STATE_NAME",
    )


def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    """patient_records whose patient_id matches no patients id."""
    orphans = shape.referential_orphans(table(spark, folder, "patient_records"), table(spark, folder, "patients"), "patient_id", "id")
    return orphans.select("record_id", "patient_id", "received_at")


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """patient_records with structs expanded and arrays exploded until none remain."""
    return shape.flatten_nested(table(spark, folder, "patient_records"))


def schema_describe(spark: SparkSession, folder: str) -> DataFrame:
    """patient_records' flattened schema as rows."""
    return schema.schema_describe(table(spark, folder, "patient_records"))


def schema_from_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each layer's declared schema from mapping_columns as lower-cased names and sized types."""
    return schema.schema_from_mapping(table(spark, folder, "mapping_columns"))


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """PAT_S2T's declared target schema classified against patients_loaded's actual schema."""
    declared = schema.declared_spark_types(table(spark, folder, "mapping_columns"), PATIENT_MAPPING)
    return schema.schema_diff(declared, schema.actual_types(table(spark, folder, "patients_loaded")))


def schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared PAT_S2T target schema against patients_loaded, with a verdict."""
    declared = schema.declared_spark_types(table(spark, folder, "mapping_columns"), PATIENT_MAPPING)
    return jobs.schema_check(spark, declared, table(spark, folder, "patients_loaded"), "schema_check_job").result


def format_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """patients written as delimited text, JSON lines and Avro, read back, and compared."""
    from parity.sources.roundtrip import round_trip

    return round_trip(table(spark, folder, "patients"))


# ----------------------------------------------------------------- indicators
def _indicators(spark, folder):
    return side(spark, folder, "indicators"), side(spark, folder, "indicators_loaded")


def content_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Content reconciliation of indicators against indicators_loaded, with evidence and history."""
    s, t = _indicators(spark, folder)
    return jobs.content_check(spark, s, t, INDICATOR_KEY, "content_check_job").result


def fingerprint_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-KPI fingerprint of indicators against indicators_loaded."""
    s, t = _indicators(spark, folder)
    return jobs.fingerprint_check(spark, s, t, INDICATOR_KEY, "fingerprint_check_job").result


RENAMED_KEYS = [("CountryCode", "countrycode"), ("IndicatorCode", "indicatorcode")]
RENAMED_COLUMNS = [("CountryName", "countryname"), ("Y2020", "y2020"), ("Y2021", "y2021")]


def recon_renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """indicators against indicators_loaded comparing only listed column pairs under other names."""
    s, t = _indicators(spark, folder)
    return compare.recon_content(s, t, RENAMED_KEYS, RENAMED_COLUMNS)


def recon_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared indicators column with a mismatch: matched and mismatched common keys."""
    s, t = _indicators(spark, folder)
    return KeyedDiff(s, t, INDICATOR_KEY).column_summary()


def recon_cell_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten differing cells per indicators column, lowest keys first."""
    s, t = _indicators(spark, folder)
    return KeyedDiff(s, t, INDICATOR_KEY).cell_diffs(10)


def recon_cell_diff_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every differing cell of indicators against indicators_loaded, kept per run for trend analysis."""
    s, t = _indicators(spark, folder)
    cells = KeyedDiff(s, t, INDICATOR_KEY).differing_cells()
    return written_evidence(cells, RunContext.for_session(spark), "cell_diffs", "recon_cell_diff_table")


def recon_key_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten keys each for mismatched, source-only and target-only indicators rows."""
    s, t = _indicators(spark, folder)
    return KeyedDiff(s, t, INDICATOR_KEY).key_samples(10)


def fp_checksum_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Whole indicators rows found on one side only, ignoring multiplicity, with no key."""
    s, t = _indicators(spark, folder)
    return fingerprint.fp_checksum_diff(s, t, INDICATOR_KEY)


def key_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each indicators key rendered as 'CountryCode=<v>, IndicatorCode=<v>'."""
    return table(spark, folder, "indicators").select("CountryCode", "IndicatorCode", render_key_label(INDICATOR_KEY).alias("key_label"))


def key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal column set of at most two columns identifying indicators rows."""
    return shape.key_discovery(table(spark, folder, "indicators"), 2)


# ----------------------------------------------------------------- listings
def _landed_typed(spark, folder):
    m = _mapping(spark, folder, LISTING_MAPPING)
    return m, expected_target(table(spark, folder, "listings_landed"), m, text_source=True)


def listing_load_mapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that listings_landed typed and cleaned by LST_L2W equals listings."""
    m = _mapping(spark, folder, LISTING_MAPPING)
    return jobs.mapping_check(
        spark,
        table(spark, folder, "listings_landed"),
        table(spark, folder, "listings"),
        m,
        LISTING_KEY,
        case_name="listing_load_mapping_job",
        text_source=True,
    ).result


def recon_content_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Landed-to-warehouse listing row statuses broken down by region (l2)."""
    m, expected = _landed_typed(spark, folder)
    actual = project_target(table(spark, folder, "listings"), m)
    return KeyedDiff(expected, actual, LISTING_KEY).status_by("l2")


def count_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of listings_landed against listings, recorded in run history."""
    return jobs.count_check(spark, side(spark, folder, "listings_landed"), side(spark, folder, "listings"), "count_check_job").result


def apply_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """listings_landed text typed under LST_L2W's declared target types, every row kept.

    Unknown declared type names are rejected before anything runs; the per-column
    count of values that failed to parse is written as evidence of the run.
    """
    m = _mapping(spark, folder, LISTING_MAPPING)
    landed = table(spark, folder, "listings_landed")
    typed = typed_landing(landed, m, keep=["_file_name", "_ingested_at"])
    write_evidence(apply_declared_schema_failures(spark, folder), RunContext.for_session(spark), "parse_failures", "apply_declared_schema")
    return typed


def apply_declared_schema_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing column, landed values that failed to parse under the declared type."""
    m = _mapping(spark, folder, LISTING_MAPPING)
    landed = table(spark, folder, "listings_landed")
    flags = unparseable_flags(landed, m)
    one = landed.agg(*[F.count_if(f).alias(f"f{i}") for i, (_, f) in enumerate(flags)])
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"f{i}").alias("failed")) for i, (n, _) in enumerate(flags)])))


def recon_key_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct-id overlap of listings_landed (trimmed, '' dropped) and listings."""
    landed = table(spark, folder, "listings_landed").select(F.trim("id").alias("k")).where(F.col("k") != "")
    return shape.key_overlap_approx(landed, table(spark, folder, "listings").select("id"))


def fp_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """listings columns in which some value repeats, with row and distinct-value counts."""
    return fingerprint.fp_duplicate_columns(table(spark, folder, "listings"))


def profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact whole-table column profile of listings, written for the run."""
    return jobs.profile_job(spark, table(spark, folder, "listings"), "profile_job").result


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table listings profile with approximate distinct counts and quartiles."""
    return profile.profile_columns(table(spark, folder, "listings"), exact=False)


def profile_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Top values of listing category columns and histograms of listing numeric columns."""
    return profile.profile_distribution(
        table(spark, folder, "listings"), ["property_type", "currency", "l1", "l2"], ["price", "rooms", "surface_total"]
    )


def profile_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of listing numeric columns."""
    return profile.profile_correlations(table(spark, folder, "listings"), LISTING_NUMERIC)


def profile_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual values and patterns per listings column."""
    return profile.profile_anomalies(table(spark, folder, "listings"))


# ----------------------------------------------------------------- quality
def _quality_tables(spark, folder):
    return {name: table(spark, folder, name) for name in QUALITY_TABLES}


def quality_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality rule against its named table, one verdict per rule."""
    return jobs.quality_suite(spark, _quality_tables(spark, folder), table(spark, folder, "quality_rules"), "quality_suite_job").result


def dq_violation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten distinct offending values per row-level quality rule."""
    rules = quality.load_rules(table(spark, folder, "quality_rules"))
    tables = _quality_tables(spark, folder)
    parts = []
    for name, df in tables.items():
        mine = [r for r in rules if r.table_name == name]
        if mine:
            parts.append(quality.violation_samples(df, mine, 10))
    return reduce(lambda a, b: a.unionByName(b), parts)


REGION_CHECKS = ("length", "regexp", "regexplist", "unique", "distinctset", "null", "notbenull")


def quality_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level listings rules evaluated within each region (l2)."""
    rules = [r for r in quality.load_rules(table(spark, folder, "quality_rules"), "listings") if r.kind in REGION_CHECKS]
    out = quality.evaluate_table(table(spark, folder, "listings"), rules, group_by=["l2"])
    return out.select("rule_id", "l2", "element_count", "unexpected_count", "passed")


# ----------------------------------------------------------------- history
def _history(spark, folder):
    return table(spark, folder, "run_history")


def history_duration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per runtime bucket with their names."""
    return history.history_duration_buckets(_history(spark, folder))


def history_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Total, failed and passed cases of the latest forty runs."""
    return history.history_trend(_history(spark, folder), 40)


def history_by_check_type(spark: SparkSession, folder: str) -> DataFrame:
    """All-time verdict counts per check type, NULL type included."""
    return history.history_by_check_type(_history(spark, folder))


def history_flaky_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose verdict changes between consecutive runs."""
    return history.history_flaky_cases(_history(spark, folder))


def history_case_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile runtime per case."""
    return history.history_case_runtime_quantiles(_history(spark, folder))


def suite_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, passed and failed cases for every run in the history."""
    return history.suite_summary(_history(spark, folder))


# ----------------------------------------------------------------- ad hoc SQL
PREVIEW_QUERIES = [
    ("q1", "SELECT STATE, COUNT(*) AS n FROM patients GROUP BY STATE"),
    ("q2", "SELECT id, CITY FROM patients WHERE GENDER = 'F'"),
    ("q3", "SELECT nosuchcol FROM patients"),
]


def sql_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """A list of ad hoc queries over patients, first three rows of each, failures reported."""
    from parity.operators.preview import sql_batch_preview

    return sql_batch_preview(table(spark, folder, "patients"), "patients", PREVIEW_QUERIES, 3)


# ----------------------------------------------------------------- suites
def migration_suite(folder: str) -> dict:
    """The migration project's suite: seven checks over the folder's tables."""
    f = folder.rstrip("/")

    def spec(name):
        return {"format": "parquet", "path": f"{f}/{name}.parquet"}

    mapping_specs = {"rules": spec("mapping_rules"), "columns": spec("mapping_columns")}
    return {
        "name": "migration",
        "cases": [
            {"name": "content_check_job", "check_type": "content", "source": spec("indicators"), "target": spec("indicators_loaded"), "keys": INDICATOR_KEY},
            {"name": "count_check_job", "check_type": "count", "source": spec("listings_landed"), "target": spec("listings")},
            {"name": "duplicate_check_job", "check_type": "duplicate", "source": spec("patients"), "target": spec("patients_loaded"), "keys": PATIENT_KEY},
            {"name": "null_check_job", "check_type": "null", "source": spec("patients"), "target": spec("patients_loaded")},
            {"name": "fingerprint_check_job", "check_type": "fingerprint", "source": spec("indicators"), "target": spec("indicators_loaded"), "keys": INDICATOR_KEY},
            {
                "name": "patient_mapping_job",
                "check_type": "mapping",
                "source": spec("patients"),
                "target": spec("patients_loaded"),
                "keys": PATIENT_KEY,
                "mapping": {"mapping_id": PATIENT_MAPPING, **mapping_specs, "lookups": {"state_codes": spec("state_codes")}},
            },
            {
                "name": "listing_load_mapping_job",
                "check_type": "mapping",
                "source": spec("listings_landed"),
                "target": spec("listings"),
                "keys": LISTING_KEY,
                "mapping": {"mapping_id": LISTING_MAPPING, **mapping_specs, "text_source": True},
            },
        ],
    }


def suite_run_job(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The migration suite plus a case whose target table is missing; one verdict per case.

    With the ``run_id`` of a stopped run, only the cases it has not recorded are run.
    """
    from parity.plans.suite import run_suite

    suite = migration_suite(folder)
    suite["cases"].append(
        {
            "name": "broken_case",
            "check_type": "count",
            "source": {"format": "parquet", "path": f"{folder.rstrip('/')}/listings.parquet"},
            "target": {"format": "parquet", "path": f"{folder.rstrip('/')}/no_such_table.parquet"},
        }
    )
    return run_suite(spark, suite, run_id=run_id).drop("checked", "failed")


def signoff_suite(folder: str, rule_tables: list[str]) -> dict:
    """Schema, quality, mapping and renamed-column checks that together sign off the migration."""

    def spec(name, **options):
        return {"format": "parquet", "path": f"{folder.rstrip('/')}/{name}.parquet", **options}

    patients, rules, columns = spec("patients_loaded"), spec("mapping_rules"), spec("mapping_columns")
    return {
        "name": "signoff",
        "cases": [
            {"name": "patients_schema", "check_type": "schema", "target": patients, "schema": {"mapping_id": PATIENT_MAPPING, "columns": columns}},
            *[
                {"name": f"quality_{name}", "check_type": "quality", "target": spec(name), "quality": {"table_name": name, "rules": spec("quality_rules")}}
                for name in rule_tables
            ],
            {
                "name": "patients_mapping",
                "check_type": "mapping",
                "source": spec("patients"),
                "target": spec("patients_loaded", exclude=["FIRST", "GENDER", "CITY"]),
                "keys": PATIENT_KEY,
                "mapping": {"mapping_id": PATIENT_MAPPING, "rules": rules, "columns": columns, "lookups": {"state_codes": spec("state_codes")}},
            },
            {
                "name": "indicators_renamed",
                "check_type": "content",
                "source": spec("indicators"),
                "target": spec("indicators_loaded"),
                "keys": RENAMED_KEYS,
                "column_pairs": RENAMED_COLUMNS,
            },
        ],
    }


def signoff_suite_job(spark: SparkSession, folder: str, check_type: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Sign off the migration: one verdict per case, with how much was checked and failed."""
    from parity.plans.suite import run_suite

    rule_tables = sorted(r[0] for r in table(spark, folder, "quality_rules").select("table_name").distinct().collect())
    done = run_suite(spark, signoff_suite(folder, rule_tables), check_type, names)
    return done.select("case_name", "check_type", "status", "checked", "failed")


def migration_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert, update and delete that brings patients_loaded to what its mapping expects."""
    actual = project_target(table(spark, folder, "patients_loaded"), _mapping(spark, folder, PATIENT_MAPPING))
    changes = KeyedDiff(patient_expected(spark, folder), actual, PATIENT_KEY).changes()
    return written_evidence(changes, RunContext.for_session(spark), "repairs", "migration_repair_job")


def control_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and price totals of delivered and stored listings per currency, region and property type."""
    delivered = landed_listing_upsert_job(spark, folder)
    return jobs.totals_check(spark, delivered, table(spark, folder, "listings"), ["currency", "l2", "property_type"], "price", "control_totals_job").result


def rule_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules that patients_loaded and listings satisfy today, ready for checking later loads."""
    from parity.operators.rule_discovery import RULE_SCHEMA, discover_rules

    rules = [r for name in ("patients_loaded", "listings") for r in discover_rules(table(spark, folder, name), name)]
    listed = spark.createDataFrame([(i, *r) for i, r in enumerate(rules, 1)], f"rule_id int, {RULE_SCHEMA}")
    return written_evidence(listed, RunContext.for_session(spark), "quality_rules", "rule_discovery_job").drop("rule_id")


# ----------------------------------------------------------------- streams
# Each stream takes an optional ``state`` folder for its checkpoint and output: called again
# with the same folder, it reads only what has landed since. Without one it starts afresh.
def _stream_paths(spark, purpose, state):
    from parity.session import scratch_dir

    base = state.rstrip("/") if state else scratch_dir(spark, f"streams/{purpose}")
    return base, f"{base}/out", f"{base}/checkpoint"


def _landing_intake(spark: SparkSession, folder: str, state: str | None) -> tuple[str, str]:
    """Take in the landed listing files; returns the folders of file counts and of rejected rows."""
    from parity.streaming import monitors

    m = _mapping(spark, folder, LISTING_MAPPING)
    path = f"{folder.rstrip('/')}/listings_landed.parquet"
    stream = monitors.read_stream(spark, path, spark.read.parquet(path).schema)
    base, out, checkpoint = _stream_paths(spark, "landing_file_counts", state)
    monitors.run_landing_intake(stream, m, out, f"{base}/quarantine", checkpoint)
    return out, f"{base}/quarantine"


def stream_landing_file_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Streaming intake of landed listing files: per file, rows, missing ids and unparseable rows."""
    from parity.streaming import monitors

    return monitors.landing_file_counts(spark, _landing_intake(spark, folder, state)[0])


def stream_landing_quarantine(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Landed listing rows that the intake rejects, as they came, with the reasons for each."""
    return spark.read.parquet(_landing_intake(spark, folder, state)[1]).drop("epoch")


def stream_records_latest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The latest nested record per patient, upserted into a table as records stream in."""
    from parity.streaming import monitors, upsert

    path = f"{folder.rstrip('/')}/patient_records.parquet"
    stream = monitors.read_stream(spark, path, spark.read.parquet(path).schema)
    _, out, checkpoint = _stream_paths(spark, "records_latest", state)
    return upsert.upsert_aggregates(stream, monitors.records_latest_stream, monitors.merge_latest, out, checkpoint)


def stream_history_daily(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Streaming daily monitor of suite results with a one-week lateness limit."""
    from parity.streaming import monitors

    path = f"{folder.rstrip('/')}/run_history.parquet"
    stream = monitors.read_stream(spark, path, spark.read.parquet(path).schema)
    _, out, checkpoint = _stream_paths(spark, "history_daily", state)
    monitors.run_partial_stream(stream, monitors.history_daily_stream, out, checkpoint)
    return monitors.history_daily(spark, out)


def stream_batch_reconcile(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each loaded patient batch reconciled against the expected rows as batches arrive."""
    from parity.streaming import monitors

    # The expected rows are the static side of every micro-batch's join: compute them once.
    expected = monitors.first_expected_rows(patient_expected(spark, folder), "id").persist()
    path = f"{folder.rstrip('/')}/patients_loaded.parquet"
    stream = monitors.read_stream(spark, path, spark.read.parquet(path).schema)
    compared = [c for c in expected.columns if c != "id"]
    _, out, checkpoint = _stream_paths(spark, "batch_reconcile", state)
    try:
        monitors.run_partial_stream(stream, lambda batch: monitors.batch_reconcile_stream(batch, expected, compared, "id"), out, checkpoint)
    finally:
        expected.unpersist()
    return monitors.batch_reconcile(spark, out)


LISTING_COLUMNS = [
    "id", "ad_type", "title", "property_type", "currency", "price_period", "l1", "l2", "l3", "l4", "l5", "l6",
    "created_on", "end_date", "rooms", "bedrooms", "bathrooms", "lat", "lon", "price", "surface_total", "surface_covered",
]


def landed_listing_upsert_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Landed listing files merged into a typed table keyed by id, latest ingest wins."""
    from parity.streaming.upsert import upsert_landed

    m = _mapping(spark, folder, LISTING_MAPPING)
    base, _, checkpoint = _stream_paths(spark, "listing_upsert", state)
    table_df = upsert_landed(spark, f"{folder.rstrip('/')}/listings_landed.parquet", m, f"{base}/table", f"{base}/quarantine", checkpoint)
    return table_df.select(*LISTING_COLUMNS, "_ingested_at")


# ----------------------------------------------------------------- suggestions and forecasts
def mapping_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested patients -> patients_loaded column mapping with name, type and value scores."""
    from parity.operators.suggest import mapping_suggest as suggest

    return suggest(table(spark, folder, "patients"), table(spark, folder, "patients_loaded"))


def history_failure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, the predicted chance that its next run fails."""
    return history.history_failure_forecast(_history(spark, folder))


# ----------------------------------------------------------------- operator-level checks
def recon_content(spark: SparkSession, folder: str) -> DataFrame:
    """The content counters of indicators against indicators_loaded, lazily, with no side outputs."""
    s, t = _indicators(spark, folder)
    return compare.recon_content(s, t, INDICATOR_KEY)


def recon_common_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators keys on both sides with both values and a match flag for every compared column."""
    s, t = _indicators(spark, folder)
    return KeyedDiff(s, t, INDICATOR_KEY).common_rows()


def recon_mismatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators keys on both sides with at least one differing compared cell."""
    s, t = _indicators(spark, folder)
    return KeyedDiff(s, t, INDICATOR_KEY).mismatched_rows()


def recon_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells per column of patients and of patients_loaded, every column listed."""
    return compare.recon_null_counts(table(spark, folder, "patients"), "source").unionByName(
        compare.recon_null_counts(table(spark, folder, "patients_loaded"), "target")
    )


def fp_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of patients and of patients_loaded in which every column is NULL."""
    p, l = table(spark, folder, "patients"), table(spark, folder, "patients_loaded")
    return p.agg(fingerprint.fp_null_rows(p).alias("null_rows")).select(F.lit("source").alias("side"), "null_rows").unionByName(
        l.agg(fingerprint.fp_null_rows(l).alias("null_rows")).select(F.lit("target").alias("side"), "null_rows")
    )


def fp_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows minus distinct whole rows of patients and of patients_loaded."""
    return fingerprint.fp_duplicate_rows(table(spark, folder, "patients"), "source").unionByName(
        fingerprint.fp_duplicate_rows(table(spark, folder, "patients_loaded"), "target")
    )
