"""Directory queries: the flat view, listings and bulk lookups.

Single-row lookups are answered for a whole table of requests at once, as
joins between the requests and the directory. Ordered listings carry an
explicit position column, computed with a global rank that does not gather
the table (or one large group) into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import email_normalized, email_ok, is_state_code, strip_unicode
from rolodex.model import Directory
from rolodex.operators.keys import join_known, rank_rows, rank_within

DEFAULT_LIMIT = 20
DEFAULT_OFFSET = 0
INTEGER_RE = r"\A[+-]?[0-9]+\z"
FLAT_COLUMNS = [
    "contact_id", "first_name", "last_name", "email", "company", "department",
    "address", "zip", "city", "state",
]
CONTACT_OUT = ["contact_id", "first_name", "last_name", "email", "company", "department"]


def _names(d: Directory) -> tuple[DataFrame, DataFrame]:
    comp = d.companies.select("company_id", F.col("name").alias("company"))
    dept = d.departments.select("department_id", F.col("name").alias("department"))
    return comp, dept


def contacts_named(d: Directory, contacts: DataFrame | None = None) -> DataFrame:
    """Contacts with the names of their company and primary department."""
    comp, dept = _names(d)
    c = d.contacts if contacts is None else contacts
    return join_known(join_known(c, comp, "company_id", "contact_id"), dept, "department_id", "contact_id")


def address_view(d: Directory, addresses: DataFrame | None = None) -> DataFrame:
    """contact_id -> address, zip, city name and state code."""
    a = d.addresses if addresses is None else addresses
    cities = d.cities.select("city_id", F.col("name").alias("city"), "state_id")
    states = d.states.select("state_id", F.col("code").alias("state"))
    placed = join_known(join_known(a, cities, "city_id", "contact_id"), states, "state_id", "contact_id")
    return placed.select("contact_id", "address", "zip", "city", "state")


def contacts_flat(d: Directory) -> DataFrame:
    """One denormalized row per stored contact; values as stored."""
    return contacts_named(d).join(address_view(d), "contact_id", "left").select(*FLAT_COLUMNS)


def list_states(d: Directory) -> DataFrame:
    """Every state, positioned by code (code point order), ties by id."""
    return rank_rows(d.states, [F.col("code").asc_nulls_last(), "state_id"], "position").select(
        "state_id", "code", "name", F.col("position").cast("int").alias("position")
    )


def city_rows(d: Directory) -> DataFrame:
    """Cities of known states with their state's stored code."""
    states = d.states.select("state_id", F.col("code").alias("state_code"))
    return d.cities.join(states, "state_id", "inner").select("city_id", "name", "state_id", "state_code")


def list_cities(d: Directory) -> DataFrame:
    """Cities of known states, positioned by state code, then name, ties by id."""
    order = [F.col("state_code").asc_nulls_last(), F.col("name").asc_nulls_last(), "city_id"]
    return rank_rows(city_rows(d), order, "position").select(
        "city_id", "name", "state_code", F.col("position").cast("int").alias("position")
    )


def list_cities_by_state(d: Directory, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer city-list calls that name a state; returns (rows, rejected).

    `calls` holds seq and the decoded state parameter. Cities are ranked once
    per upper-cased state code, then joined to the calls naming that code.
    """
    ok = is_state_code("state_param")
    rejected = calls.filter(~ok).select("seq", F.lit("invalid_state").alias("reason"))
    valid = calls.filter(ok).select("seq", F.upper("state_param").alias("code_key"))
    cities = city_rows(d).withColumn("code_key", F.upper("state_code"))
    ranked = rank_within(cities, ["code_key"], [F.col("name").asc_nulls_last(), "city_id"], "position")
    rows = valid.join(ranked, "code_key", "inner").select("seq", "position", "city_id", "name", "state_code")
    return rows, rejected


def _email_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split path-email calls into (valid with normalized email, rejected)."""
    stripped = strip_unicode("path_email")
    checked = calls.withColumns({"_ok": email_ok(stripped), "lookup": email_normalized(stripped)})
    rejected = checked.filter(~F.col("_ok")).select("seq", F.lit("invalid_email").alias("reason"))
    return checked.filter("_ok").drop("_ok"), rejected


def _asked_contacts(d: Directory, valid: DataFrame) -> DataFrame:
    """The contact with the smallest id of each email that a call asks for, the email as `lookup`.

    Only these rows go on to further joins: a few lookups do not join the whole directory.
    """
    asked = valid.select("lookup").distinct()
    known = d.contacts.where("contact_id is not null").withColumnRenamed("email", "lookup").join(asked, "lookup", "left_semi")
    columns = ["contact_id", "first_name", "last_name", "company_id", "department_id"]
    return known.groupBy("lookup").agg(F.min(F.struct(*columns)).alias("contact")).select("lookup", "contact.*")


def get_contacts(d: Directory, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look up each call's email; found tells a match from a miss."""
    valid, rejected = _email_calls(calls)
    named = contacts_named(d, _asked_contacts(d, valid)).withColumn("email", F.col("lookup"))
    rows = valid.select("seq", "lookup").join(named, "lookup", "left").select(
        "seq", F.col("contact_id").isNotNull().alias("found"), *CONTACT_OUT
    )
    return rows, rejected


def get_addresses(d: Directory, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Address of each call's contact; a contact without one is found with NULLs."""
    valid, rejected = _email_calls(calls)
    asked = _asked_contacts(d, valid).select("lookup", "contact_id")
    placed = address_view(d, d.addresses.join(asked, "contact_id", "left_semi"))
    rows = valid.select("seq", "lookup").join(asked.join(placed, "contact_id", "left"), "lookup", "left").select(
        "seq", F.col("contact_id").isNotNull().alias("found"), "address", "zip", "city", "state"
    )
    return rows, rejected


def list_phones(d: Directory, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phones of every contact holding each call's exact email, positioned by kind then number."""
    valid, rejected = _email_calls(calls)
    owners = d.contacts.select("contact_id", F.col("email").alias("lookup"))
    phones = (
        valid.select("seq", "lookup")
        .join(owners, "lookup", "inner")
        .join(d.phones, "contact_id", "inner")
        .select("seq", "kind", "number")
    )
    order = [F.col("kind").asc_nulls_last(), F.col("number").asc_nulls_last()]
    rows = rank_within(phones, ["seq"], order, "position").select("seq", "position", "kind", "number")
    return rows, rejected


def _bounded(text: Column, valid: Column, default: int) -> Column:
    """The integer in `text`; one of any length beyond the range of row numbers becomes its end."""
    far = F.lit(10**18).cast("decimal(38,0)")
    number = F.coalesce(text.try_cast("decimal(38,0)"), F.when(F.trim(text).startswith("-"), -far).otherwise(far))
    return F.when(text.isNotNull() & valid, F.greatest(-far, F.least(far, number))).otherwise(F.lit(default).cast("decimal(38,0)"))


def parse_page(calls: DataFrame) -> DataFrame:
    """limit and offset of listing calls, with defaults, and why a call is refused."""
    lim, off = F.col("limit_text"), F.col("offset_text")
    lim_ok = lim.isNull() | lim.rlike(INTEGER_RE)
    off_ok = off.isNull() | off.rlike(INTEGER_RE)
    limit, offset = _bounded(lim, lim_ok, DEFAULT_LIMIT), _bounded(off, off_ok, DEFAULT_OFFSET)
    reason = (
        F.when(~(lim_ok & off_ok), F.lit("not_integer"))
        .when((limit < 0) | (offset < 0), F.lit("negative"))
    )
    return calls.select("seq", limit.alias("limit"), offset.alias("offset"), reason.alias("reason"))


def list_contacts(d: Directory, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each listing call's page of contacts ordered by id.

    Contacts are ranked by id once; each call's page is the rank range
    (offset, offset + limit], expanded only up to the number of contacts, then
    joined on rank, so the work is proportional to the rows returned. Names are
    looked up for these rows only.
    """
    pages = parse_page(calls)
    rejected = pages.filter(F.col("reason").isNotNull()).select("seq", "reason")
    total = d.contacts.count()
    valid = pages.filter(F.col("reason").isNull())
    first = F.col("offset") + 1
    last = F.least(F.col("offset") + F.col("limit"), F.lit(total).cast("decimal(38,0)"))
    wanted = valid.filter(first <= last).select(
        "seq", F.col("offset").cast("long").alias("offset"),
        F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("rank"),
    )
    ranked = rank_rows(d.contacts.drop("created_at", "updated_at"), ["contact_id"], "rank")
    rows = contacts_named(d, wanted.join(ranked, "rank", "inner")).select(
        "seq", (F.col("rank") - F.col("offset")).cast("int").alias("position"), *CONTACT_OUT
    )
    return rows, rejected


# Reference SQL (DuckDB, snapshot tables as views named dir_<table>).

CONTACTS_FLAT_SQL = """
SELECT c.contact_id, c.first_name, c.last_name, c.email, co.name AS company, de.name AS department,
       a.address, a.zip, ci.name AS city, st.code AS state
FROM dir_contacts c
LEFT JOIN dir_companies co ON co.company_id = c.company_id
LEFT JOIN dir_departments de ON de.department_id = c.department_id
LEFT JOIN dir_addresses a ON a.contact_id = c.contact_id
LEFT JOIN dir_cities ci ON ci.city_id = a.city_id
LEFT JOIN dir_states st ON st.state_id = ci.state_id
"""

LIST_STATES_SQL = """
SELECT state_id, code, name,
       CAST(row_number() OVER (ORDER BY code ASC NULLS LAST, state_id) AS INTEGER) AS position
FROM dir_states
"""

LIST_CITIES_SQL = """
SELECT ci.city_id, ci.name, st.code AS state_code,
       CAST(row_number() OVER (ORDER BY st.code ASC NULLS LAST, ci.name ASC NULLS LAST, ci.city_id) AS INTEGER) AS position
FROM dir_cities ci JOIN dir_states st ON st.state_id = ci.state_id
"""
