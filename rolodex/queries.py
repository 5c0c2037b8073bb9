"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the staging export (`contact_rows`), the raw CSV uploads
(`csv_lines`), the request log (`api_calls`), the removal orders
(`removals`) and the directory snapshot (`dir_<table>`), one Parquet file
each. Jobs that write tables put them in a new folder under the session's
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.model import Directory, read_snapshot
from rolodex.operators import cleanse, headcount, integrity, lookups, people, profile, repair, similar_names, survivorship
from rolodex.operators import load as load_ops
from rolodex.operators import requests as request_ops
from rolodex.operators import removals as removal_ops
from rolodex.operators import validate
from rolodex.operators.survivorship import survivors as choose_survivors
from rolodex.plans import api_log, forgetting
from rolodex.plans import ingest as ingest_plan
from rolodex.plans import load_reports as load_plan
from rolodex.plans import replay as replay_plan
from rolodex.plans import timeline
from rolodex.runtime import cache_scope, new_folder
from rolodex.sources import csv_upload, export
from rolodex.sources import requests as request_source

RUN_TS = ingest_plan.DEFAULT_RUN_TS
_log = logging.getLogger("rolodex.queries")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "contact_rows")


def api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_calls")


def snapshot(spark: SparkSession, data_dir: str) -> Directory:
    return read_snapshot(spark, data_dir)


# Staging cleaning and profiling

def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_fields(contact_rows(spark, data_dir))


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.match_keys(contact_rows(spark, data_dir))


def drop_blank_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.drop_blank_emails(contact_rows(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.blank_to_null(contact_rows(spark, data_dir))


def state_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.state_code_filter(contact_rows(spark, data_dir))


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.distinct_departments(contact_rows(spark, data_dir))


def distinct_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.distinct_memberships(contact_rows(spark, data_dir))


def department_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return survivorship.department_frequency(contact_rows(spark, data_dir))


def survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    return choose_survivors(contact_rows(spark, data_dir))


def staging_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.staging_count(contact_rows(spark, data_dir))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_emails(contact_rows(spark, data_dir))


def contact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.contact_count_line(snapshot(spark, data_dir).contacts)


def redelivered_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.redelivered_loads(contact_rows(spark, data_dir))


def approx_distinct_email_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_email_keys(contact_rows(spark, data_dir))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.load_quality_report(contact_rows(spark, data_dir))


# Bulk-load steps, each for the whole export as one batch over the snapshot

def _one_batch(spark: SparkSession, data_dir: str):
    rows = contact_rows(spark, data_dir)
    return rows, choose_survivors(rows), snapshot(spark, data_dir)


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    _, surv, d = _one_batch(spark, data_dir)
    return load_ops.load_states(surv, d.states)


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    _, surv, d = _one_batch(spark, data_dir)
    return load_ops.load_cities(surv, load_ops.load_states(surv, d.states), d.cities)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    _, surv, d = _one_batch(spark, data_dir)
    return load_ops.load_companies(surv, d.companies)


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, d = _one_batch(spark, data_dir)
    return load_ops.load_departments(rows, d.departments)


def _refused(surv: DataFrame) -> bool:
    """True when the batch would be refused (a survivor lacks a name); it then changes nothing."""
    try:
        load_ops.refuse_incomplete_names(surv)
    except load_ops.LoadRefused as err:
        _log.warning("load refused: %s", err)
        return True
    return False


def _merged_contacts(rows, surv, d) -> DataFrame:
    companies = load_ops.load_companies(surv, d.companies)
    departments = load_ops.load_departments(rows, d.departments)
    return load_ops.merge_contacts(surv, d.contacts, companies, departments, RUN_TS), departments


def merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, surv, d = _one_batch(spark, data_dir)
    if _refused(surv):
        return d.contacts
    return _merged_contacts(rows, surv, d)[0]


def merge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, surv, d = _one_batch(spark, data_dir)
    if _refused(surv):
        return d.addresses
    contacts, _ = _merged_contacts(rows, surv, d)
    states = load_ops.load_states(surv, d.states)
    cities = load_ops.load_cities(surv, states, d.cities)
    return load_ops.merge_addresses(surv, contacts, states, cities, d.addresses)


def merge_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, surv, d = _one_batch(spark, data_dir)
    if _refused(surv):
        return d.phones
    contacts, _ = _merged_contacts(rows, surv, d)
    return load_ops.merge_phones(surv, contacts, d.phones)


def load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, surv, d = _one_batch(spark, data_dir)
    if _refused(surv):
        return d.memberships
    contacts, departments = _merged_contacts(rows, surv, d)
    return load_ops.load_memberships(rows, contacts, departments, d.memberships)


def first_load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export as one batch into an empty directory, as the flat view.

    The eight tables are kept in a new folder. A refused batch changes nothing,
    which leaves the directory empty.
    """
    try:
        with cache_scope():
            loaded, _ = ingest_plan.first_load_directory(contact_rows(spark, data_dir), RUN_TS)
            folder = new_folder(spark, "first-load")
            loaded.write(folder)
        return lookups.contacts_flat(Directory.read(spark, folder))
    except load_ops.LoadRefused as err:
        _log.warning("load refused: %s", err)
        return lookups.contacts_flat(Directory.empty(spark))


def ingest_staging_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging load once, in arrival order, over the snapshot; the final flat view."""
    final, _ = ingest_plan.ingest_staging_loads(
        spark, contact_rows(spark, data_dir), snapshot(spark, data_dir), new_folder(spark, "ingest-loads")
    )
    return lookups.contacts_flat(final)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV upload as one batch, in file name order, over the snapshot; the final flat view."""
    final, _ = ingest_plan.ingest_csv_files(
        spark, table(spark, data_dir, "csv_lines"), snapshot(spark, data_dir),
        new_folder(spark, "ingest-csv"), RUN_TS,
    )
    return lookups.contacts_flat(final)


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each staging load did to the snapshot, refused loads included."""
    return load_plan.load_reports(spark, contact_rows(spark, data_dir), snapshot(spark, data_dir), new_folder(spark, "load-reports"))


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each contact while the staging loads were applied to the snapshot."""
    return load_plan.contact_history(spark, contact_rows(spark, data_dir), snapshot(spark, data_dir), new_folder(spark, "history"))


def refused_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_plan.refused_loads(contact_rows(spark, data_dir), table(spark, data_dir, "csv_lines"))


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.duplicate_people(contact_rows(spark, data_dir))


def match_rows_without_email(spark: SparkSession, data_dir: str) -> DataFrame:
    d = snapshot(spark, data_dir)
    return people.match_rows_without_email(contact_rows(spark, data_dir), d.contacts, d.phones)


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of one company spelled differently, among stored and staged ones."""
    return similar_names.similar_companies(
        snapshot(spark, data_dir).companies.select("name"), contact_rows(spark, data_dir).select("company_name")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed uploads, written as staging; refused files are written beside them with line and field count."""
    rows, refused = csv_upload.csv_scan(table(spark, data_dir, "csv_lines"))
    folder = new_folder(spark, "csv-scan")
    refused.write.parquet(os.path.join(folder, "refused"))
    rows.write.parquet(os.path.join(folder, "staging"))
    return spark.read.schema(rows.schema).parquet(os.path.join(folder, "staging"))


def json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_source.json_requests(api_calls(spark, data_dir))


def validate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validate_text(api_calls(spark, data_dir))


def validate_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validate_state_code(api_calls(spark, data_dir))


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validate_email(api_calls(spark, data_dir))


# Reports on the snapshot and on what a load would drop


# Integrity

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_not_null(snapshot(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(snapshot(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(snapshot(spark, data_dir))


def check_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_state_code(snapshot(spark, data_dir))


def audit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity report, written as a table; returns the written report."""
    folder = new_folder(spark, "audit")
    integrity.audit_directory(snapshot(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def repair_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat view of the repaired snapshot; its tables, the rows set aside and the checks of the result go to a new folder."""
    folder = new_folder(spark, "repair")
    repaired, aside = repair.repair_directory(snapshot(spark, data_dir))
    repaired.write(os.path.join(folder, "tables"))
    aside.write.parquet(os.path.join(folder, "quarantine"))
    repaired = Directory.read(spark, os.path.join(folder, "tables"))
    integrity.audit_directory(repaired).write.parquet(os.path.join(folder, "checks"))
    return lookups.contacts_flat(repaired)


# Deletes

def _removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "removals")


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    new, report = removal_ops.delete_cascade(_removals(spark, data_dir), snapshot(spark, data_dir))
    folder = new_folder(spark, "delete-cascade")
    report.write.parquet(os.path.join(folder, "report"))
    new.write(os.path.join(folder, "tables"))
    return spark.read.parquet(os.path.join(folder, "report"))


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    d = snapshot(spark, data_dir)
    new, report = removal_ops.delete_set_null(_removals(spark, data_dir), d, RUN_TS)
    folder = new_folder(spark, "delete-set-null")
    report.write.parquet(os.path.join(folder, "changes"))
    new.write(os.path.join(folder, "tables"))
    return spark.read.parquet(os.path.join(folder, "changes"))


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    d = snapshot(spark, data_dir)
    new, report = removal_ops.delete_restrict(_removals(spark, data_dir), d, RUN_TS)
    folder = new_folder(spark, "delete-restrict")
    report.write.parquet(os.path.join(folder, "outcomes"))
    new.write(os.path.join(folder, "tables"))
    return spark.read.parquet(os.path.join(folder, "outcomes"))


def apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    d = snapshot(spark, data_dir)
    new, report = removal_ops.apply_removals(_removals(spark, data_dir), d, RUN_TS)
    folder = new_folder(spark, "removals")
    report.write.parquet(os.path.join(folder, "outcomes"))
    new.write(os.path.join(folder, "tables"))
    return spark.read.parquet(os.path.join(folder, "outcomes"))


def forget_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What naming removed people is erased from exports, uploads and request log; the new tables go to a new folder."""
    return forgetting.forget_contacts(
        spark, contact_rows(spark, data_dir), table(spark, data_dir, "csv_lines"), api_calls(spark, data_dir),
        _removals(spark, data_dir), snapshot(spark, data_dir).contacts, new_folder(spark, "forget"),
    )


def rebuild_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat directory after all loads, write calls and removals, merged on one timeline."""
    return lookups.contacts_flat(timeline.rebuild_directory(
        spark, contact_rows(spark, data_dir), api_calls(spark, data_dir), _removals(spark, data_dir),
        snapshot(spark, data_dir), new_folder(spark, "rebuild"),
    ))


def lost_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits made by calls that a later staging load overwrote with another value."""
    return timeline.lost_edits(contact_rows(spark, data_dir), api_calls(spark, data_dir), snapshot(spark, data_dir))


# Export

def export_directory_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat directory as JSON Lines in a new folder; returns (contact_id, json)."""
    d = snapshot(spark, data_dir)
    export.write_json_lines(d, new_folder(spark, "export-json"))
    return export.export_json(d)


# Directory reads

def contacts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.contacts_flat(snapshot(spark, data_dir))


def headcount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return headcount.headcount_report(snapshot(spark, data_dir))


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.list_states(snapshot(spark, data_dir))


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.list_cities(snapshot(spark, data_dir))


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_source.parse_reads(api_calls(spark, data_dir))


def _answered(spark: SparkSession, label: str, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The answer rows; seq and reason of each refused call are written to a new folder."""
    rejected.write.parquet(os.path.join(new_folder(spark, label), "rejected"))
    return rows


def list_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _reads(spark, data_dir).filter((F.col("path") == "/cities") & F.col("state_param").isNotNull())
    return _answered(spark, "list-cities-by-state", *lookups.list_cities_by_state(snapshot(spark, data_dir), calls))


def list_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _reads(spark, data_dir).filter(F.col("route") == "GET /contacts")
    return _answered(spark, "list-contacts", *lookups.list_contacts(snapshot(spark, data_dir), calls))


def get_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _reads(spark, data_dir).filter(F.col("route") == "GET /contacts/{email}")
    return _answered(spark, "get-contacts", *lookups.get_contacts(snapshot(spark, data_dir), calls))


def get_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _reads(spark, data_dir).filter(F.col("route") == "GET /addresses/{email}")
    return _answered(spark, "get-addresses", *lookups.get_addresses(snapshot(spark, data_dir), calls))


def list_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _reads(spark, data_dir).filter(F.col("route") == "GET /phones/{email}")
    return _answered(spark, "list-phones", *lookups.list_phones(snapshot(spark, data_dir), calls))


def answer_api_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and item count of every read call; the answer rows go to JSON Lines files."""
    answers, rows = replay_plan.answer_api_reads(snapshot(spark, data_dir), api_calls(spark, data_dir))
    replay_plan.write_answers(rows, new_folder(spark, "read-answers"))
    return answers


# Write requests

def replay_api_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, outcomes = replay_plan.replay_api_writes(
        spark, api_calls(spark, data_dir), snapshot(spark, data_dir), new_folder(spark, "replay"), RUN_TS
    )
    return outcomes


def replay_api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, reason and item count of every call of the log, reads seeing earlier writes."""
    return api_log.replay_api_log(spark, api_calls(spark, data_dir), snapshot(spark, data_dir), new_folder(spark, "api-log"), RUN_TS)


def _writes(spark: SparkSession, data_dir: str, result: str, tables: list[str], *routes: str) -> DataFrame:
    """Apply the calls of some routes; new tables and rejected calls go to a new folder beside the result."""
    calls = request_ops.route_calls(api_calls(spark, data_dir), *routes)
    folder = new_folder(spark, result.replace("_", "-"))
    return replay_plan.apply_routes(calls, snapshot(spark, data_dir), folder, RUN_TS, result, tables)


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "companies", ["companies"], "POST /companies")


def upsert_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "departments", ["departments"], "POST /departments")


def upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "states", ["states"], "POST /states")


def resolve_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "state_resolution", [], "POST /cities")


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "cities", ["cities"], "POST /cities")


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "contacts", ["contacts", "companies", "departments"], "POST /contacts")


def update_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "contacts", ["contacts", "companies", "departments"], "PUT /contacts/{email}")


def resolve_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "contact_resolution", [], "POST /addresses", "POST /phones")


def upsert_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "addresses", ["addresses", "cities"], "POST /addresses")


def upsert_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _writes(spark, data_dir, "phones", ["phones"], "POST /phones")
