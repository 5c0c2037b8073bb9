"""Deletes with the model's foreign-key actions: cascade, set null and restrict.

Parquet has no DELETE, so each delete is a rewrite of the affected tables:
anti-joins remove rows, left joins clear references. `apply_removals` gives
the result of applying orders one at a time without a per-order loop: since
removals never add rows, an order's outcome only depends on *when* each
blocking child row disappears, which a join and a grouped max can tell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.model import Directory, conform
from rolodex.operators.keys import rank_rows

# Largest order position, standing for "never removed".
NEVER = 2**62


def _ids(removals: DataFrame, entities: list[str]) -> DataFrame:
    return removals.filter(F.col("entity").isin(*entities)).select("entity", "entity_id").distinct()


def _cascade_contacts(d: Directory, gone: DataFrame) -> Directory:
    """Remove contacts in `gone` (contact_id) and every child row that names them."""
    return d.replace(**{
        name: d.table(name).join(gone, "contact_id", "left_anti")
        for name in ("contacts", "addresses", "phones", "memberships")
    })


def delete_cascade(removals: DataFrame, d: Directory) -> tuple[Directory, DataFrame]:
    """Delete ordered contacts with their addresses, phones and memberships.

    Orders for ids that no contact has remove nothing, not even children left without a contact.
    Returns the new directory and one row per touched table with rows removed and left.
    """
    gone = _ids(removals, ["contact"]).select(F.col("entity_id").alias("contact_id"))
    gone = gone.join(d.contacts, "contact_id", "left_semi")
    new = _cascade_contacts(d, gone)
    flagged = gone.withColumn("_gone", F.lit(True))
    parts = []
    for name in ("contacts", "addresses", "phones", "memberships"):
        hit = F.col("_gone").isNotNull()
        parts.append(
            d.table(name).select("contact_id").join(flagged, "contact_id", "left").agg(
                F.lit(f"dir_{name}").alias("table_name"),
                F.count_if(hit).cast("long").alias("removed"),
                F.count_if(~hit).cast("long").alias("remaining"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return new, out


def _clear(child: DataFrame, col: str, gone: DataFrame, touch: dict[str, object] | None = None) -> tuple[DataFrame, DataFrame]:
    """Set `col` to NULL where it names an id in `gone`; returns (new child, changed rows)."""
    g = gone.select(F.col("entity_id").alias("_gone"), F.lit(True).alias("_hit"))
    joined = child.join(g, child[col] == g["_gone"], "left")
    hit = F.col("_hit").isNotNull()
    cols = {col: F.when(hit, F.lit(None).cast("long")).otherwise(F.col(col))}
    for name, value in (touch or {}).items():
        cols[name] = F.when(hit, F.lit(value).cast("timestamp")).otherwise(F.col(name))
    changed = joined.filter(hit).select("contact_id", F.col(col).alias("old_id"))
    return joined.withColumns(cols).drop("_gone", "_hit"), changed


def delete_set_null(removals: DataFrame, d: Directory, run_ts: dt.datetime) -> tuple[Directory, DataFrame]:
    """Delete ordered companies and cities that exist; clear references to them, stamping contacts."""
    companies = _ids(removals, ["company"]).join(d.companies, F.col("entity_id") == F.col("company_id"), "left_semi")
    cities = _ids(removals, ["city"]).join(d.cities, F.col("entity_id") == F.col("city_id"), "left_semi")
    contacts, c_changed = _clear(d.contacts, "company_id", companies, {"updated_at": run_ts})
    addresses, a_changed = _clear(d.addresses, "city_id", cities)
    new = d.replace(
        companies=d.companies.join(companies.select(F.col("entity_id").alias("company_id")), "company_id", "left_anti"),
        cities=d.cities.join(cities.select(F.col("entity_id").alias("city_id")), "city_id", "left_anti"),
        contacts=conform(contacts, "contacts"),
        addresses=conform(addresses, "addresses"),
    )
    report = c_changed.select(
        F.lit("dir_contacts").alias("table_name"), "contact_id", F.lit("company_id").alias("column_name"), "old_id"
    ).unionByName(a_changed.select(
        F.lit("dir_addresses").alias("table_name"), "contact_id", F.lit("city_id").alias("column_name"), "old_id"
    ))
    return new, report


def delete_restrict(removals: DataFrame, d: Directory, run_ts: dt.datetime) -> tuple[Directory, DataFrame]:
    """Delete ordered states and departments unless cities or memberships still refer to them."""
    orders = _ids(removals, ["state", "department"])
    states = d.states.select(F.col("state_id").alias("entity_id"), F.lit("state").alias("entity"))
    depts = d.departments.select(F.col("department_id").alias("entity_id"), F.lit("department").alias("entity"))
    present = states.unionByName(depts).distinct().withColumn("_present", F.lit(True))
    blockers = (
        d.cities.select(F.lit("state").alias("entity"), F.col("state_id").alias("entity_id"))
        .unionByName(d.memberships.select(F.lit("department").alias("entity"), F.col("department_id").alias("entity_id")))
        .distinct().withColumn("_blocked", F.lit(True))
    )
    outcome = (
        orders.join(present, ["entity", "entity_id"], "left")
        .join(blockers, ["entity", "entity_id"], "left")
        .select(
            "entity", "entity_id",
            F.when(F.col("_present").isNull(), F.lit("absent"))
            .when(F.col("_blocked").isNotNull(), F.lit("refused"))
            .otherwise(F.lit("deleted")).alias("outcome"),
        )
    )
    deleted = outcome.filter(F.col("outcome") == "deleted")
    new = _drop_restricted(d, deleted, run_ts)
    return new, outcome


def _drop_restricted(d: Directory, deleted: DataFrame, run_ts: dt.datetime) -> Directory:
    gone_states = deleted.filter(F.col("entity") == "state").select(F.col("entity_id").alias("state_id"))
    gone_depts = deleted.filter(F.col("entity") == "department")
    contacts, _ = _clear(d.contacts, "department_id", gone_depts, {"updated_at": run_ts})
    return d.replace(
        states=d.states.join(gone_states, "state_id", "left_anti"),
        departments=d.departments.join(
            gone_depts.select(F.col("entity_id").alias("department_id")), "department_id", "left_anti"
        ),
        contacts=conform(contacts, "contacts"),
    )


def apply_removals(removals: DataFrame, d: Directory, run_ts: dt.datetime) -> tuple[Directory, DataFrame]:
    """Apply all orders one at a time in (requested_at, removal_id) order.

    Contacts, companies and cities are deleted by their first order that finds
    them; later orders find them absent. A state (department) is deleted by its
    first order placed after the last of its cities (members) was removed;
    earlier orders are refused, later ones find it absent.
    """
    ordered = rank_rows(
        removals.select("removal_id", "requested_at", "entity", "entity_id"),
        ["requested_at", "removal_id"], "t",
    )
    present = _present_ids(d)
    first = (
        ordered.join(present, ["entity", "entity_id"], "inner")
        .groupBy("entity", "entity_id").agg(F.min("t").alias("first_t"))
    )
    # When each contact and city disappears (never, if no order finds it).
    gone_at = first.filter(F.col("entity").isin("contact", "city"))
    contact_gone = gone_at.filter(F.col("entity") == "contact").select(
        F.col("entity_id").alias("contact_id"), F.col("first_t").alias("gone_t")
    )
    city_gone = gone_at.filter(F.col("entity") == "city").select(
        F.col("entity_id").alias("city_id"), F.col("first_t").alias("gone_t")
    )
    # The moment the last blocking child of each state or department is gone.
    state_free = (
        d.cities.join(city_gone, "city_id", "left")
        .groupBy(F.col("state_id").alias("entity_id"))
        .agg(F.max(F.coalesce(F.col("gone_t"), F.lit(NEVER).cast("long"))).alias("free_t"))
        .withColumn("entity", F.lit("state"))
    )
    dept_free = (
        d.memberships.join(contact_gone, "contact_id", "left")
        .groupBy(F.col("department_id").alias("entity_id"))
        .agg(F.max(F.coalesce(F.col("gone_t"), F.lit(NEVER).cast("long"))).alias("free_t"))
        .withColumn("entity", F.lit("department"))
    )
    free = state_free.unionByName(dept_free)
    restricted = ordered.filter(F.col("entity").isin("state", "department"))
    first_ok = (
        restricted.join(present, ["entity", "entity_id"], "inner")
        .join(free, ["entity", "entity_id"], "left")
        .filter(F.col("free_t").isNull() | (F.col("t") > F.col("free_t")))
        .groupBy("entity", "entity_id").agg(F.min("t").alias("del_t"))
    )
    simple_first = first.filter(F.col("entity").isin("contact", "company", "city")).select(
        "entity", "entity_id", F.col("first_t").alias("del_t")
    )
    deletions = simple_first.unionByName(first_ok)
    judged = ordered.join(deletions, ["entity", "entity_id"], "left").join(
        present.withColumn("_present", F.lit(True)), ["entity", "entity_id"], "left"
    )
    outcome = (
        F.when(F.col("_present").isNull(), F.lit("absent"))
        .when(F.col("del_t").isNull(), F.lit("refused"))
        .when(F.col("t") < F.col("del_t"), F.lit("refused"))
        .when(F.col("t") == F.col("del_t"), F.lit("deleted"))
        .otherwise(F.lit("absent"))
    )
    report = judged.select("removal_id", "entity", "entity_id", outcome.alias("outcome"))
    deleted = deletions.select("entity", "entity_id")
    new = _final_after(d, deleted, run_ts)
    return new, report


def _present_ids(d: Directory) -> DataFrame:
    parts = [
        d.contacts.select(F.lit("contact").alias("entity"), F.col("contact_id").alias("entity_id")),
        d.companies.select(F.lit("company").alias("entity"), F.col("company_id").alias("entity_id")),
        d.cities.select(F.lit("city").alias("entity"), F.col("city_id").alias("entity_id")),
        d.states.select(F.lit("state").alias("entity"), F.col("state_id").alias("entity_id")),
        d.departments.select(F.lit("department").alias("entity"), F.col("department_id").alias("entity_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _final_after(d: Directory, deleted: DataFrame, run_ts: dt.datetime) -> Directory:
    def ids(entity: str) -> DataFrame:
        return deleted.filter(F.col("entity") == entity).select("entity_id")

    contacts_gone = ids("contact").select(F.col("entity_id").alias("contact_id"))
    d1 = _cascade_contacts(d, contacts_gone)
    contacts, _ = _clear(d1.contacts, "company_id", ids("company"), {"updated_at": run_ts})
    contacts, _ = _clear(contacts, "department_id", ids("department"), {"updated_at": run_ts})
    addresses, _ = _clear(d1.addresses, "city_id", ids("city"))
    def drop(t: DataFrame, col: str, entity: str) -> DataFrame:
        return t.join(ids(entity).select(F.col("entity_id").alias(col)), col, "left_anti")

    return d1.replace(
        contacts=conform(contacts, "contacts"),
        addresses=conform(addresses, "addresses"),
        companies=drop(d.companies, "company_id", "company"),
        cities=drop(d.cities, "city_id", "city"),
        states=drop(d.states, "state_id", "state"),
        departments=drop(d.departments, "department_id", "department"),
    )
