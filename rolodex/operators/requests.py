"""Write requests applied in bulk, with the result of applying them one by one.

Calls take effect in `seq` order and each sees what earlier calls created.
Because no write route deletes anything, the only thing a call needs to know
about earlier calls is *whether* the contact or state it names already
exists, which is "exists in the directory, or was first created by an
applied call with a smaller seq". That turns the sequence into joins against
per-key first-seq tables, and the last valid call per key wins through
`max_by` aggregations, so a whole log is applied in a few shuffles and a hot
key is pre-aggregated map-side.

New ids are larger than every existing id and follow the seq of the call that
first created the key (the largest id in any table plus that seq), which is
also the order a call-by-call run would use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.model import ID_COLUMNS, Directory, conform
from rolodex.operators.keys import highest_ids, join_known
from rolodex.operators.validate import checked_writes
from rolodex.runtime import remember, shared_folder
from rolodex.sources.requests import route_of

CONTACT_ROUTES = ["POST /contacts", "PUT /contacts/{email}"]
# Stands for "existed before the first call".
ALWAYS = -(2**63)


@dataclass
class WriteResult:
    directory: Directory
    outcomes: DataFrame
    companies: DataFrame
    departments: DataFrame
    states: DataFrame
    cities: DataFrame
    contacts: DataFrame
    addresses: DataFrame
    phones: DataFrame
    state_resolution: DataFrame
    contact_resolution: DataFrame
    #: Phones that no table held before: contact_id, kind, and the first call that named them.
    new_phones: DataFrame
    #: Largest id before the first call, by id column. A new id is this plus the seq of the call that made it.
    last_ids: dict[str, int]

    def rejected(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") == "rejected").select("seq", "reason")


def _route(*routes: str) -> Column:
    return F.col("route").isin(*routes)


def _new_after(first_seen: DataFrame, key: list[str], existing_keys: DataFrame, id_col: str, base: int) -> DataFrame:
    """Keys first seen in the calls and not in the table, with new ids.

    A call creates at most one key per table, so `base + first_seq` is unique,
    larger than every existing id and in first-seq order, without a ranking pass.
    """
    new = first_seen.join(existing_keys, key, "left_anti")
    return new.withColumn(id_col, (F.lit(base) + F.col("first_seq")).cast("long"))


def _get_or_create(names: DataFrame, table: DataFrame, id_col: str, base: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """names(name, seq) -> (lookup(name, id, created), new table, new rows)."""
    first = names.groupBy("name").agg(F.min("seq").alias("first_seq"))
    existing = table.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min(id_col).alias(id_col))
    new = _new_after(first, ["name"], existing.select("name"), id_col, base)
    lookup = (
        existing.withColumn("created", F.lit(False))
        .unionByName(new.select("name", id_col, F.lit(True).alias("created")))
        .join(first.select("name"), "name", "left_semi")
    )
    return lookup, table.unionByName(new.select(id_col, "name")), new


def _last(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The values of the call with the highest seq per key."""
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("seq")).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def _upsert_rows(old: DataFrame, src: DataFrame, key: list[str], values: list[str], name: str) -> DataFrame:
    o = old.alias("o")
    s = src.select(*key, *values, F.lit(True).alias("_hit")).alias("s")
    hit = F.col("s._hit").isNotNull()
    kept = o.join(s, [F.col(f"o.{k}") == F.col(f"s.{k}") for k in key], "left").select(
        *[F.col(f"o.{k}").alias(k) for k in key],
        *[F.when(hit, F.col(f"s.{v}")).otherwise(F.col(f"o.{v}")).alias(v) for v in values],
    )
    added = src.join(old.select(*key), key, "left_anti")
    return conform(kept, name).unionByName(conform(added, name))


def apply_writes(api_calls: DataFrame, d: Directory, run_ts: dt.datetime) -> WriteResult:
    """Apply every write call of `api_calls` to `d` as if one at a time in seq order."""
    ts = F.lit(run_ts).cast("timestamp")
    last_ids = highest_ids(d.tables(), list(ID_COLUMNS.values()))
    # Checkpointed: the verdict expressions are large, and every later plan
    # would otherwise carry (and re-analyse) them.
    shared_folder(api_calls.sparkSession)
    cw = checked_writes(api_calls).checkpoint(eager=True)
    valid = F.col("valid")
    mismatch = (F.col("route") == "PUT /contacts/{email}") & valid & ~F.coalesce(
        F.col("path_norm") == F.col("email"), F.lit(False)
    )
    contact_calls = cw.filter(_route(*CONTACT_ROUTES) & valid & ~mismatch)

    # Contacts: when each exact email first exists, and its (smallest) id.
    dir_emails = d.contacts.groupBy("email").agg(F.min("contact_id").alias("contact_id"))
    first_contact = contact_calls.groupBy("email").agg(F.min("seq").alias("first_seq"))
    new_contacts = remember(_new_after(
        first_contact, ["email"], dir_emails.select("email"), "contact_id", last_ids["contact_id"]
    ))
    contact_avail = dir_emails.withColumn("avail", F.lit(ALWAYS).cast("long")).unionByName(
        new_contacts.select("email", "contact_id", F.col("first_seq").alias("avail"))
    )

    # States: codes are matched ignoring case; a new code becomes usable from its first call on.
    state_calls = cw.filter((F.col("route") == "POST /states") & valid)
    dir_upper = d.states.groupBy(F.upper("code").alias("code_key")).agg(F.min("state_id").alias("state_id"))
    first_state = state_calls.groupBy("code").agg(F.min("seq").alias("first_seq"))
    new_states = remember(_new_after(
        first_state, ["code"], d.states.select("code"), "state_id", last_ids["state_id"]
    ))
    state_avail = dir_upper.withColumn("avail", F.lit(ALWAYS).cast("long")).unionByName(
        new_states.select(F.upper("code").alias("code_key"), "state_id", F.col("first_seq").alias("avail"))
        .join(dir_upper.select("code_key"), "code_key", "left_anti")
    )

    def resolve_state(calls: DataFrame, code: Column) -> DataFrame:
        s = state_avail.select(
            F.col("code_key").alias("_ck"), F.col("state_id").alias("_sid"), F.col("avail").alias("_savail")
        )
        j = calls.join(s, F.upper(code) == s["_ck"], "left")
        ok = F.col("_sid").isNotNull() & (F.col("_savail") < F.col("seq"))
        return j.withColumn("resolved_state", F.when(ok, F.col("_sid"))).drop("_ck", "_sid", "_savail")

    def resolve_contact(calls: DataFrame) -> DataFrame:
        c = contact_avail.select(
            F.col("email").alias("_em"), F.col("contact_id").alias("_cid"), F.col("avail").alias("_cavail")
        )
        j = calls.join(c, calls["email"] == c["_em"], "left")
        ok = F.col("_cid").isNotNull() & (F.col("_cavail") < F.col("seq"))
        return j.withColumn("contact_id", F.when(ok, F.col("_cid"))).drop("_em", "_cid", "_cavail")

    # City calls need their state to exist by then.
    city_calls = resolve_state(cw.filter((F.col("route") == "POST /cities") & valid), F.col("state_code"))
    # Address and phone calls need their contact; addresses naming a city also need the state.
    addr_calls = resolve_contact(cw.filter((F.col("route") == "POST /addresses") & valid))
    wants_city = F.coalesce((F.col("city") != "") & F.col("state").isNotNull(), F.lit(False))
    addr_calls = resolve_state(addr_calls, F.when(wants_city, F.col("state")))
    phone_calls = resolve_contact(cw.filter((F.col("route") == "POST /phones") & valid))

    reason = (
        F.when(~valid, F.lit("invalid"))
        .when(mismatch, F.lit("email_mismatch"))
        .when(_route("POST /addresses", "POST /phones") & F.col("contact_id").isNull(), F.lit("contact_not_found"))
        .when((F.col("route") == "POST /cities") & F.col("resolved_state").isNull(), F.lit("unknown_state"))
        .when((F.col("route") == "POST /addresses") & wants_city & F.col("resolved_state").isNull(), F.lit("unknown_state"))
    )
    resolved = (
        city_calls.select("seq", F.lit(None).cast("long").alias("contact_id"), "resolved_state")
        .unionByName(addr_calls.select("seq", "contact_id", "resolved_state"))
        .unionByName(phone_calls.select("seq", "contact_id", F.lit(None).cast("long").alias("resolved_state")))
    )
    judged = remember(cw.join(resolved, "seq", "left").withColumn("reason", reason))
    outcomes = judged.select(
        "seq", "route",
        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
    )
    applied = judged.filter(F.col("reason").isNull())

    # Companies and departments: every applied call naming one gets or creates it.
    comp_names = applied.filter(F.col("route") == "POST /companies").select("name", "seq").unionByName(
        applied.filter(_route(*CONTACT_ROUTES) & F.col("company").isNotNull()).select(F.col("company").alias("name"), "seq")
    )
    comp_lookup, companies, _ = _get_or_create(comp_names, d.companies, "company_id", last_ids["company_id"])
    dept_names = applied.filter(F.col("route") == "POST /departments").select("name", "seq").unionByName(
        applied.filter(_route(*CONTACT_ROUTES) & F.col("department").isNotNull()).select(F.col("department").alias("name"), "seq")
    )
    dept_lookup, departments, _ = _get_or_create(dept_names, d.departments, "department_id", last_ids["department_id"])
    comp_lookup, dept_lookup = remember(comp_lookup), remember(dept_lookup)

    # States: new codes added; the last applied call per exact code sets the name.
    st_applied = applied.filter(F.col("route") == "POST /states")
    last_name = _last(st_applied, ["code"], ["name"])
    states_named = d.states.join(last_name.withColumnRenamed("name", "_new"), "code", "left").select(
        "state_id", "code", F.coalesce(F.col("_new"), F.col("name")).alias("name")
    )
    new_state_rows = new_states.join(last_name, "code", "inner").select("state_id", "code", "name")
    states = conform(states_named, "states").unionByName(conform(new_state_rows, "states"))
    states_out = last_name.join(
        d.states.groupBy("code").agg(F.min("state_id").alias("_old")), "code", "left"
    ).join(new_states.select("code", F.col("state_id").alias("_new")), "code", "left").select(
        "code", F.coalesce("_old", "_new").alias("state_id"), "name", F.col("_old").isNull().alias("created")
    )

    # Cities: from applied city calls (name stripped) and addresses naming city and state (as sent).
    city_src = (
        applied.filter(F.col("route") == "POST /cities").select("name", F.col("resolved_state").alias("state_id"), "seq")
        .unionByName(
            applied.filter((F.col("route") == "POST /addresses") & wants_city)
            .select(F.col("city").alias("name"), F.col("resolved_state").alias("state_id"), "seq")
        )
    )
    city_first = city_src.groupBy("name", "state_id").agg(F.min("seq").alias("first_seq"))
    dir_city = d.cities.groupBy("name", "state_id").agg(F.min("city_id").alias("city_id"))
    new_cities = remember(_new_after(
        city_first, ["name", "state_id"], dir_city.select("name", "state_id"), "city_id", last_ids["city_id"]
    ))
    city_lookup = remember(
        dir_city.withColumn("created", F.lit(False))
        .unionByName(new_cities.select("name", "state_id", "city_id", F.lit(True).alias("created")))
    )
    cities = d.cities.unionByName(conform(new_cities, "cities"))
    codes = states.select("state_id", F.col("code").alias("state_code"))
    cities_out = (
        applied.filter(F.col("route") == "POST /cities")
        .select("name", F.col("resolved_state").alias("state_id")).distinct()
        .join(city_lookup, ["name", "state_id"], "inner")
        .join(codes.groupBy("state_id").agg(F.min("state_code").alias("state_code")), "state_id", "left")
        .select("name", "state_id", "city_id", "state_code", "created")
    )

    # Contacts: the last applied call per email sets names and links.
    last_contact = _last(contact_calls, ["email"], ["first_name", "last_name", "company", "department"])
    linked = join_known(last_contact, comp_lookup.select(F.col("name").alias("company"), "company_id"), "company", "email")
    linked = join_known(linked, dept_lookup.select(F.col("name").alias("department"), "department_id"), "department", "email")
    src = linked.select("email", "first_name", "last_name", "company_id", "department_id")
    o, s = d.contacts.alias("o"), src.withColumn("_hit", F.lit(True)).alias("s")
    hit = F.col("s._hit").isNotNull()
    kept = o.join(s, F.col("o.email") == F.col("s.email"), "left").select(
        F.col("o.contact_id").alias("contact_id"),
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ("first_name", "last_name")],
        F.col("o.email").alias("email"),
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ("company_id", "department_id")],
        F.col("o.created_at").alias("created_at"),
        F.when(hit, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )
    added = new_contacts.join(src, "email", "inner").withColumns({"created_at": ts, "updated_at": ts})
    contacts = conform(kept, "contacts").unionByName(conform(added, "contacts"))
    contacts_out = linked.join(
        dir_emails.select("email", F.col("contact_id").alias("_old")), "email", "left"
    ).join(new_contacts.select("email", F.col("contact_id").alias("_new")), "email", "left").select(
        "email", F.coalesce("_old", "_new").alias("contact_id"), "first_name", "last_name",
        "company", "department", F.col("_old").isNull().alias("created"),
    )

    # Addresses: the last applied call per contact sets all three fields.
    addr_applied = applied.filter(F.col("route") == "POST /addresses").join(
        city_lookup.select(F.col("name").alias("_cn"), F.col("state_id").alias("_cs"), F.col("city_id").alias("_city")),
        wants_city & (F.col("city") == F.col("_cn")) & (F.col("resolved_state") == F.col("_cs")),
        "left",
    ).select("seq", "contact_id", F.col("_city").alias("city_id"), "address", "zip")
    last_addr = _last(addr_applied, ["contact_id"], ["city_id", "address", "zip"])
    addresses = _upsert_rows(d.addresses, last_addr, ["contact_id"], ["city_id", "address", "zip"], "addresses")
    addresses_out = (
        last_addr.join(cities.select("city_id", F.col("name").alias("city"), "state_id"), "city_id", "left")
        .join(states.select("state_id", F.col("code").alias("state")), "state_id", "left")
        .select("contact_id", "city_id", "address", "zip", "city", "state")
    )

    # Phones: the last applied call per (contact, kind) replaces the number.
    ph_applied = applied.filter(F.col("route") == "POST /phones").select("seq", "contact_id", "kind", "number")
    last_phone = _last(ph_applied, ["contact_id", "kind"], ["number"])
    phones = _upsert_rows(d.phones, last_phone, ["contact_id", "kind"], ["number"], "phones")

    new_phones = ph_applied.groupBy("contact_id", "kind").agg(F.min("seq").alias("first_seq")).join(
        d.phones.select("contact_id", "kind"), ["contact_id", "kind"], "left_anti"
    )

    directory = d.replace(
        states=states, cities=cities, companies=companies, departments=departments,
        contacts=contacts, addresses=addresses, phones=phones,
    )
    state_resolution = city_calls.select(
        "seq", F.col("state_code"),
        F.col("resolved_state").alias("state_id"),
    )
    contact_resolution = addr_calls.select("seq", "email", "contact_id").unionByName(
        phone_calls.select("seq", "email", "contact_id")
    )
    return WriteResult(
        directory=directory, outcomes=outcomes,
        companies=comp_lookup.join(
            applied.filter(F.col("route") == "POST /companies").select("name").distinct(), "name", "left_semi"
        ).select("name", "company_id", "created"),
        departments=dept_lookup.join(
            applied.filter(F.col("route") == "POST /departments").select("name").distinct(), "name", "left_semi"
        ).select("name", "department_id", "created"),
        states=states_out, cities=cities_out, contacts=contacts_out,
        addresses=addresses_out, phones=last_phone.select("contact_id", "kind", "number"),
        state_resolution=state_resolution, contact_resolution=contact_resolution,
        new_phones=new_phones, last_ids=last_ids,
    )


def route_calls(api_calls: DataFrame, *routes: str) -> DataFrame:
    """Only the calls of the given write routes (method and path pattern)."""
    return api_calls.filter(route_of(F.col("method"), F.col("path")).isin(*routes))
