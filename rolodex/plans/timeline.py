"""Everything that happened to a directory, merged on one timeline: staging loads, write requests and removals.

Each event has a place `t`. Removals name ids, and new rows get ids that no removal
names, so only rows of the start can go: a row lives from the event that made it to
the first removal that finds it, and a key that is named again afterwards gets a new
row. With these lives as tables, what an event finds is a join on its key and a
comparison of times, so all events are applied at once, whatever their number.

Two removals depend on more: states stay while a city refers to them, departments
while a member does. Both are counted over time.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, is_clean_state, null_if_empty
from rolodex.model import ID_COLUMNS, Directory
from rolodex.operators.keys import assign_ids, highest_ids, join_known, rank_rows, running_totals
from rolodex.operators.load import PHONE_KINDS
from rolodex.operators.survivorship import survivors_of_loads
from rolodex.operators.validate import CONTACT_ROUTES, checked_writes
from rolodex.runtime import stored

#: Places on the timeline before the first event and after the last.
START, NEVER = 0, 2**62
#: The tables that removals name, by entity.
ENTITIES = {"contact": "contacts", "company": "companies", "department": "departments", "city": "cities", "state": "states"}


def _union(*parts: DataFrame) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def events(contact_rows: DataFrame, api_calls: DataFrame, removals: DataFrame) -> DataFrame:
    """(kind, id, at, t): every load, write call and removal with its time and place on the timeline.

    Calls take effect in the order of `seq`, so one that was logged late has the latest time of those before it.
    """
    calls = running_totals(api_calls.select("seq", "method", "received_at"), [], "seq", "received_at", "at", F.max)
    return stored(rank_rows(_union(
        contact_rows.groupBy(F.col("load_id").alias("id")).agg(F.min("received_at").alias("at")).select(F.lit(0).alias("kind"), "id", "at"),
        calls.where(F.col("method").isin("POST", "PUT")).select(F.lit(1).alias("kind"), F.col("seq").alias("id"), "at"),
        removals.select(F.lit(2).alias("kind"), F.col("removal_id").alias("id"), F.col("requested_at").alias("at")),
    ), ["at", "kind", "id"], "t"), "timeline")


def _held(asked: DataFrame, lives: DataFrame, key: list[str]) -> DataFrame:
    """`asked` (key, t) with `held`: id and end of the row that holds the key at that time, the smallest id of several."""
    rows = lives.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("id", "born", "gone"))).alias("_rows"))
    live = F.filter("_rows", lambda row: (row.born <= F.col("t")) & (row.gone > F.col("t")))
    # Without a key nothing is found; the second column spreads such rows over all tasks.
    lacking = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    asked = asked.withColumn("_spread", F.when(lacking, F.xxhash64(*asked.columns)).otherwise(0))
    found = asked.join(rows.withColumn("_spread", F.lit(0).cast("long")), [*key, "_spread"], "left")
    return found.withColumn("held", F.get(live, F.lit(0))).drop("_rows", "_spread")


def _with_created(lives: DataFrame, asked: DataFrame, key: list[str], last_id: int) -> DataFrame:
    """The lives and those of the rows that `asked` (key, t) creates: of each key, the first time it is asked for and nobody holds it.

    New rows are never removed, so there is one for each key at most.
    """
    missing = _held(asked.select(*key, "t").distinct(), lives, key).where("held is null").groupBy(*key).agg(F.min("t").alias("born"))
    new = assign_ids(missing, key, "id", last_id).withColumn("gone", F.lit(NEVER))
    return stored(lives.unionByName(new.select(lives.columns)), "lives")


def _first_free(orders: DataFrame, uses: DataFrame) -> DataFrame:
    """(id, gone): the first of the orders (id, t) for each id at which nothing uses it.

    `uses` has (id, born, gone) of each row that refers to the id.
    """
    steps = _union(
        uses.select("id", F.col("born").alias("t"), F.lit(1).alias("n")),
        uses.where(F.col("gone") < NEVER).select("id", F.col("gone").alias("t"), F.lit(-1).alias("n")),
    ).join(orders.select("id").distinct(), "id", "left_semi").groupBy("id", "t").agg(F.sum("n").alias("n"))
    both = steps.withColumn("order", F.lit(False)).unionByName(orders.select("id", "t", F.lit(0).cast("long").alias("n"), F.lit(True).alias("order")))
    used = running_totals(both, ["id"], "t", "n", "used")
    return stored(used.where("order and used = 0").groupBy("id").agg(F.min("t").alias("gone")), "removed")


def _lives(table: DataFrame, id_col: str, key: list[str], gone: DataFrame) -> DataFrame:
    """(key, id, born, gone) of the rows of a table at the start."""
    rows = table.select(*key, F.col(id_col).alias("id"), F.lit(START).cast("long").alias("born"))
    return rows.join(gone, "id", "left").withColumn("gone", F.coalesce("gone", F.lit(NEVER)))


def _names(survivors: DataFrame) -> DataFrame:
    """What loads write to the contacts themselves."""
    return survivors.select("email", "t", "first_name", "last_name", null_if_empty("company_name").alias("company"), "department")


class Timeline:
    """The events of a directory's life and the rows that they leave."""

    def __init__(self, contact_rows: DataFrame, api_calls: DataFrame, removals: DataFrame, start: Directory):
        self.start = start
        self.events = events(contact_rows, api_calls, removals)
        at = lambda kind, name: self.events.where(F.col("kind") == kind).select(F.col("id").alias(name), "t")
        self.orders = stored(removals.join(at(2, "removal_id"), "removal_id").select("removal_id", "entity", F.col("entity_id").alias("id"), "t"), "orders")
        self.last_ids = highest_ids(start.tables(), list(ID_COLUMNS.values()))
        for entity, name in ENTITIES.items():  # an id that an order names is never given out
            named = self.orders.where(F.col("entity") == entity).agg(F.max("id")).first()[0] or 0
            self.last_ids[ID_COLUMNS[name]] = max(self.last_ids[ID_COLUMNS[name]], named)

        loads = F.broadcast(at(0, "load_id"))  # one row a load, so that no staging row is moved to meet its load
        chosen = stored(survivors_of_loads(contact_rows).join(loads, "load_id"), "survivors")
        self.refused_loads = stored(chosen.where("first_name is null or last_name is null").select("load_id").distinct(), "refused")
        self.survivors = chosen.join(F.broadcast(self.refused_loads), "load_id", "left_anti")
        # A copy of a line adds no department, so these rows need not be told apart.
        accepted = contact_rows.join(F.broadcast(self.refused_loads), "load_id", "left_anti").join(loads, "load_id")
        self.load_departments, self.load_members = self._departments_of_loads(accepted)
        self.calls = stored(checked_writes(api_calls).join(at(1, "seq"), "seq"), "calls")
        self._contacts()
        self._places()
        self._names()

    def _departments_of_loads(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each load's distinct department names, and pairs of email and department."""
        pairs = rows.select("t", F.lower(F.trim("email")).alias("email_key"), F.trim("department").alias("name")).where(has_text("name")).distinct()
        pairs = stored(pairs, "departments")
        return pairs.select("name", "t").distinct(), pairs.where(has_text("email_key"))

    def _gone(self, entity: str) -> DataFrame:
        """(id, gone) of rows that the first order for them removes, whatever refers to them."""
        return self.orders.where(F.col("entity") == entity).groupBy("id").agg(F.min("t").alias("gone"))

    def _contacts(self) -> None:
        """Lives of contacts, the last write to each email, and whom address and phone calls find."""
        mismatch = (F.col("route") == "PUT /contacts/{email}") & ~F.coalesce(F.col("path_norm") == F.col("email"), F.lit(False))
        called = self.calls.where(F.col("route").isin(*CONTACT_ROUTES) & F.col("valid") & ~mismatch)
        self.edits = called.select("email", "t", "first_name", "last_name", "company", "department")
        self.writes = self.edits.unionByName(_names(self.survivors))
        lives = _lives(self.start.contacts, "contact_id", ["email"], self._gone("contact"))
        self.contacts = _with_created(lives, self.writes, ["email"], self.last_ids["contact_id"])
        children = self.calls.where(F.col("route").isin("POST /addresses", "POST /phones") & F.col("valid"))
        self.children = stored(_held(children, self.contacts, ["email"]).withColumn("contact_id", F.col("held.id")).drop("held"), "children")
        self.mismatches = self.calls.where(F.col("valid") & mismatch).select("seq")

    def _places(self) -> None:
        """Lives of states and cities. Which cities hold a state depends on which states are there, so both are settled in turns."""
        wants = F.coalesce((F.col("city") != "") & F.col("state").isNotNull(), F.lit(False))
        self.addressed = self.children.where(F.col("route") == "POST /addresses").withColumn("code_key", F.when(wants, F.upper("state")))
        asked = _union(
            self.calls.where((F.col("route") == "POST /cities") & F.col("valid")).select("seq", "t", "name", F.upper("state_code").alias("code_key")),
            self.addressed.where("contact_id is not null and code_key is not null").select("seq", "t", F.col("city").alias("name"), "code_key"),
        )
        named = _union(
            self.calls.where((F.col("route") == "POST /states") & F.col("valid")).select("code", "t"),
            self.survivors.where(is_clean_state("state")).select(F.col("state").alias("code"), "t"),
        )
        loaded = self.survivors.where(has_text("city")).select("t", F.col("city").alias("name"), F.col("state").alias("code"))
        orders = self.orders.where(F.col("entity") == "state").select("id", "t")
        cities = _lives(self.start.cities, "city_id", ["name", "state_id"], self._gone("city"))
        gone = orders.limit(0).withColumnRenamed("t", "gone")
        while True:
            self.states = _with_created(_lives(self.start.states, "state_id", ["code"], gone), named, ["code"], self.last_ids["state_id"])
            by_key = self.states.withColumn("code_key", F.upper("code"))
            self.city_calls = stored(_held(asked, by_key, ["code_key"]).select("seq", "t", "name", F.col("held.id").alias("state_id")), "cities")
            made = _held(loaded, self.states, ["code"]).select("t", "name", F.col("held.id").alias("state_id"))
            made = made.unionByName(self.city_calls.drop("seq")).where("state_id is not null")
            self.cities = _with_created(cities, made, ["name", "state_id"], self.last_ids["city_id"])
            free = _first_free(orders.join(self.start.states, F.col("id") == F.col("state_id"), "left_semi"), self.cities.select(F.col("state_id").alias("id"), "born", "gone"))
            if free.exceptAll(gone).isEmpty() and gone.exceptAll(free).isEmpty():
                return
            gone = free

    def _names(self) -> None:
        """Lives of companies and departments, and the memberships that loads add."""
        of = lambda route, column: self.calls.where((F.col("route") == route) & F.col("valid")).select("name", "t").unionByName(
            self.writes.where(F.col(column).isNotNull()).select(F.col(column).alias("name"), "t"))
        self.companies = _with_created(
            _lives(self.start.companies, "company_id", ["name"], self._gone("company")), of("POST /companies", "company"), ["name"], self.last_ids["company_id"]
        )
        members = self.load_members.join(self.contacts.select(F.lower("email").alias("email_key"), F.col("id").alias("contact_id"), "born", "gone"), "email_key")
        members = stored(members.where("born <= t and t < gone").select("name", "t", "contact_id", F.col("gone").alias("left")), "members")
        orders = self.orders.where(F.col("entity") == "department").select("id", "t").join(self.start.departments, F.col("id") == F.col("department_id"), "left_semi")
        stayed = self.start.memberships.select(F.col("department_id").alias("id"), "contact_id", F.lit(START).cast("long").alias("t"))
        stayed = stayed.join(self._leaving(), "contact_id", "left").withColumn("left", F.coalesce("left", F.lit(NEVER)))
        joined = members.join(self.start.departments.select(F.col("department_id").alias("id"), "name"), "name").select("id", "contact_id", "t", "left")
        uses = stayed.unionByName(joined).groupBy("id", "contact_id").agg(F.min("t").alias("born"), F.max("left").alias("gone"))
        lives = _lives(self.start.departments, "department_id", ["name"], _first_free(orders, uses))
        self.departments = _with_created(lives, of("POST /departments", "department").unionByName(self.load_departments), ["name"], self.last_ids["department_id"])
        self.members = members

    def _leaving(self) -> DataFrame:
        """(contact_id, left) of the contacts of the start that are removed."""
        return self.contacts.where(F.col("gone") < NEVER).select(F.col("id").alias("contact_id"), F.col("gone").alias("left"))

    def outcomes(self) -> tuple[DataFrame, DataFrame]:
        """(seq, reason) of each rejected call, and (removal_id, outcome) of each removal."""
        unknown = self.city_calls.where("state_id is null").select("seq")
        calls = _union(*[df.select("seq", F.lit(reason).alias("reason")) for reason, df in {
            "invalid": self.calls.where("not valid"), "email_mismatch": self.mismatches,
            "contact_not_found": self.children.where("contact_id is null"), "unknown_state": unknown,
        }.items()])
        lives = _union(*[getattr(self, name).where("born = 0").select(F.lit(entity).alias("entity"), "id", "gone") for entity, name in ENTITIES.items()])
        outcome = F.when(F.col("gone").isNull() | (F.col("t") > F.col("gone")), "absent").when(F.col("t") == F.col("gone"), "deleted").otherwise("refused")
        return calls, self.orders.join(lives, ["entity", "id"], "left").select("removal_id", "entity", F.col("id").alias("entity_id"), outcome.alias("outcome"))

    def _loaded(self) -> DataFrame:
        """The survivors of loads with the contact they were written to, if it is still there."""
        ids = self.contacts.where(F.col("gone") == NEVER).select("email", F.col("id").alias("contact_id"), "born")
        return self.survivors.drop("load_id").join(ids, "email").where("born <= t")

    def _address_writes(self, loads: DataFrame) -> DataFrame:
        """(contact_id, email, t, held, address, zip) of each write to an address; `held` is the city it found."""
        codes = self.states.select(F.col("id").alias("state_id"), "code")
        by_code = self.cities.join(codes, "state_id").select(F.col("name").alias("city"), F.col("code").alias("state"), "id", "born", "gone")
        placed = _held(loads.select("contact_id", "email", "t", "address", "zip", "city", "state"), by_code, ["city", "state"])
        in_city = _held(self.city_calls, self.cities, ["name", "state_id"]).select("seq", "held", F.col("state_id").isNull().alias("unknown"))
        called = self.addressed.where("contact_id is not null").join(in_city, "seq", "left").where("unknown is null or not unknown")
        return _union(
            placed.select("contact_id", "email", "t", "held", null_if_empty("address").alias("address"), null_if_empty("zip").alias("zip")),
            called.select("contact_id", "email", "t", "held", "address", "zip"),
        )

    def _phone_writes(self, loads: DataFrame) -> DataFrame:
        """(contact_id, email, t, kind, number) of each write to a phone."""
        kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("number")) for c, kind in PHONE_KINDS]))
        loaded = loads.select("contact_id", "email", "t", kinds.alias("p")).select("contact_id", "email", "t", "p.*").where(has_text("number"))
        called = self.children.where("route = 'POST /phones' and contact_id is not null")
        return loaded.unionByName(called.select("contact_id", "email", "t", "kind", "number"))

    def edited_field_writes(self) -> DataFrame:
        """(email, fields, t, values): what each load and call left in the fields of contacts that calls edited, as the flat view shows them.

        Fields that are always written together are one row. Only for a timeline without removals.
        """
        edits = self.edits.select("email").unionByName(self.children.where("contact_id is not null").select("email"))
        edited = stored(edits.distinct(), "edited")
        # Many contacts are only loaded. Their rows are left out before anything is joined to them.
        # Without removals each survivor has its contact, whose id is not asked for.
        loads = self.survivors.join(edited, "email", "left_semi").withColumn("contact_id", F.lit(None).cast("long"))
        loads = stored(loads.drop("load_id"), "loaded")
        named = self.edits.unionByName(_names(loads))
        cities = self.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "state_id").distinct()
        codes = self.states.select(F.col("id").alias("state_id"), F.col("code").alias("state")).distinct()
        placed = self._address_writes(loads).withColumn("city_id", F.col("held.id"))
        placed = join_known(join_known(placed, cities, "city_id", "t"), codes, "state_id", "t")
        phones = self._phone_writes(loads).where(F.col("kind").isin(*[kind for _, kind in PHONE_KINDS]))
        together = lambda df, *fields: df.select("email", F.array(*map(F.lit, fields)).alias("fields"), "t", F.array(*fields).alias("values"))
        return _union(
            together(named, "first_name", "last_name", "company", "department"), together(placed, "address", "zip", "city", "state"),
            phones.select("email", F.array("kind").alias("fields"), "t", F.array("number").alias("values")),
        )

    def directory(self) -> Directory:
        """The eight tables after the last event."""
        time = self.events.select("t", "at")
        alive = F.col("gone") == NEVER
        kept = lambda lives, id_col: lives.where(alive).select(F.col("id").alias(id_col), *[c for c in lives.columns if c not in ("id", "born", "gone")], "born")
        lasting = lambda held: F.when(held["gone"] == NEVER, held["id"])

        # Contacts: the last write to their email, unless what it linked is gone since; a lost link stamps them too.
        last = self.writes.groupBy("email").agg(F.max_by(F.struct("t", "first_name", "last_name", "company", "department"), "t").alias("w")).select("email", "w.*")
        for name, lives, id_col in (("company", self.companies, "company_id"), ("department", self.departments, "department_id")):
            last = _held(last.withColumn("name", F.col(name)), lives, ["name"]).withColumnRenamed("held", id_col).drop("name")
        written = last.select("email", "t", "first_name", "last_name", *[F.struct(F.col(c)["id"].alias("id"), F.col(c)["gone"].alias("gone")).alias(c) for c in ("company_id", "department_id")])
        before = self.start.contacts.select("contact_id", *[F.col(c).alias(f"_{c}") for c in ("first_name", "last_name", "company_id", "department_id", "created_at", "updated_at")])
        for lives, id_col in ((self.companies, "company_id"), (self.departments, "department_id")):
            ends = lives.where(~alive).select(F.col("id").alias(f"_{id_col}"), F.col("gone").alias(f"_{id_col}_gone"))
            before = before.join(ends, f"_{id_col}", "left")
        c = kept(self.contacts, "contact_id").join(before, "contact_id", "left").join(written, "email", "left")
        hit = F.col("t").isNotNull()
        link = lambda name: F.when(hit, lasting(F.col(name))).when(F.col(f"_{name}_gone").isNull(), F.col(f"_{name}"))
        lost = lambda name: F.when(hit, F.nullif(F.col(name)["gone"], F.lit(NEVER))).otherwise(F.col(f"_{name}_gone"))
        c = c.withColumn("touched", F.greatest("t", lost("company_id"), lost("department_id")))
        c = c.join(time.select(F.col("t").alias("touched"), F.col("at").alias("touched_at")), "touched", "left")
        c = c.join(time.select(F.col("t").alias("born"), F.col("at").alias("born_at")), "born", "left")
        contacts = c.select(
            "contact_id", *[F.when(hit, F.col(n)).otherwise(F.col(f"_{n}")).alias(n) for n in ("first_name", "last_name")], "email",
            link("company_id").alias("company_id"), link("department_id").alias("department_id"),
            F.coalesce("_created_at", "born_at").alias("created_at"), F.coalesce("touched_at", "_updated_at").alias("updated_at"),
        )

        loads = self._loaded()
        address = self._address_writes(loads).select("contact_id", "t", lasting(F.col("held")).alias("city_id"), "address", "zip")
        gone_cities = self.cities.where(~alive).select(F.col("id").alias("city_id"), F.lit(True).alias("_lost"))
        was = self.start.addresses.join(gone_cities, "city_id", "left").withColumn("city_id", F.when(F.col("_lost").isNull(), F.col("city_id")))
        phone = self._phone_writes(loads).drop("email")
        named = self.calls.where((F.col("route") == "POST /states") & F.col("valid")).groupBy("code").agg(F.max("t").alias("t"), F.max_by("name", "t").alias("last"))
        states = kept(self.states, "state_id").join(named, "code", "left").join(self.start.states.select("state_id", "name"), "state_id", "left")
        departments = self.departments.select("name", F.col("id").alias("department_id"), "born", "gone")
        members = self.members.where(F.col("left") == NEVER).join(departments, "name").where("born <= t and t < gone").select("contact_id", "department_id").distinct()
        stayed = self.start.memberships.join(self._leaving(), "contact_id", "left_anti")
        return Directory.from_tables({
            "states": states.select("state_id", "code", F.coalesce(F.when(F.col("t") >= F.col("born"), F.col("last")), "name", "code").alias("name")),
            "cities": kept(self.cities, "city_id"), "companies": kept(self.companies, "company_id"),
            "departments": kept(self.departments, "department_id"), "contacts": contacts,
            "addresses": self._latest(was, address, ["contact_id"], ["city_id", "address", "zip"]),
            "phones": self._latest(self.start.phones, phone, ["contact_id", "kind"], ["number"]),
            "memberships": stayed.unionByName(members.join(stayed, ["contact_id", "department_id"], "left_anti")),
        })

    def _latest(self, table: DataFrame, writes: DataFrame, key: list[str], values: list[str]) -> DataFrame:
        """Rows of contacts that are still there, each key with the values of the last write to it."""
        last = writes.groupBy(*key).agg(F.max_by(F.struct(*values), "t").alias("w"))
        merged = table.select(*key, F.struct(*values).alias("old")).join(last, key, "full").join(self._leaving(), "contact_id", "left_anti")
        return merged.select(*key, *[F.when(F.col("w").isNotNull(), F.col("w")[v]).otherwise(F.col("old")[v]).alias(v) for v in values])


def rebuild_directory(
    spark: SparkSession, contact_rows: DataFrame, api_calls: DataFrame, removals: DataFrame, start: Directory, run_dir: str
) -> Directory:
    """The directory after all loads, write calls and removals, in the order in which they happened.

    `run_dir`, a new folder, then holds the eight tables in `tables`, and in
    `refused_loads`, `rejected_calls` and `removals` what was turned down and why.
    """
    line = Timeline(contact_rows, api_calls, removals, start)
    line.directory().write(os.path.join(run_dir, "tables"))
    calls, orders = line.outcomes()
    line.refused_loads.withColumn("reason", F.lit("missing_name")).write.parquet(os.path.join(run_dir, "refused_loads"))
    calls.write.parquet(os.path.join(run_dir, "rejected_calls"))
    orders.write.parquet(os.path.join(run_dir, "removals"))
    return Directory.read(spark, os.path.join(run_dir, "tables"))


def lost_edits(contact_rows: DataFrame, api_calls: DataFrame, start: Directory) -> DataFrame:
    """Edits made by calls that the next write to the same field, a load, replaced by another value.

    Returns (seq, field, email, load_id, edited, loaded): the call, the field of the
    flat view or the kind of phone, the contact, the load, and both values. Removals
    are left out of account; refused loads and rejected calls write nothing.

    What a load replaced is the last write before it, a running maximum over the
    writes to the field. So no contact's writes are gathered in one task, however
    often it is edited.
    """
    nothing = start.contacts.sparkSession.createDataFrame([], "removal_id long, requested_at timestamp, entity string, entity_id long")
    line = Timeline(contact_rows, api_calls, nothing, start)
    of = lambda kind, name: line.events.where(F.col("kind") == kind).select("t", F.col("id").alias(name))
    writes = line.edited_field_writes().join(F.broadcast(of(0, "load_id")), "t", "left")  # one row a load
    writes = stored(writes.withColumn("edit", F.col("load_id").isNull()), "field-writes")
    field = ["email", "fields"]
    writes = writes.join(writes.where("edit").select(*field).distinct(), field, "left_semi")
    # Each load is there twice: just before it writes, to ask for the last write, and as a write, whose values nobody asks for.
    write = F.struct("t", "edit", F.when(F.col("edit"), F.col("values")).alias("values"))
    made = writes.select(*field, (F.col("t") * 2 + 1).alias("place"), write.alias("write"))
    asking = writes.where("not edit").select(*field, (F.col("t") * 2).alias("place"), "load_id", F.col("values").alias("by_load"))
    replaced = running_totals(made.unionByName(asking, allowMissingColumns=True), field, "place", "write", "last", F.max)
    pairs = F.arrays_zip(F.col("fields").alias("field"), F.col("last.values").alias("edited"), F.col("by_load").alias("loaded"))
    lost = replaced.where("load_id is not null and last.edit").select(F.col("last.t").alias("t"), "email", "load_id", F.inline(pairs).alias("field", "edited", "loaded"))
    return lost.where("not (edited <=> loaded)").join(of(1, "seq"), "t").select("seq", "field", "email", "load_id", "edited", "loaded")
