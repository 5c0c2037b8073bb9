"""How many contacts each place and department has, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import has_text
from rolodex.model import Directory
from rolodex.operators.keys import join_known
from rolodex.operators.lookups import address_view


def _by_place(people: DataFrame, *department: str) -> DataFrame:
    """Counts for all places, each state and each city, of rows that are unique in contact (and department)."""
    finest = people.groupBy("state", "city", *department).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("reachable").alias("r")
    )
    sets = [["state", "city", *department], ["state", *department], [*department]]
    levels = finest.groupingSets(sets, "state", "city", *department).agg(
        F.grouping("state").alias("no_state"), F.grouping("city").alias("no_city"),
        F.sum("n").alias("contacts"), F.sum("r").alias("with_phone"),
    )
    level = F.when(F.col("no_state") == 1, "all").when(F.col("no_city") == 1, "state").otherwise("city")
    return levels.where("contacts > 0").select(
        level.alias("place_level"), F.lit(bool(department)).alias("by_department"), "state", "city",
        (F.col("department") if department else F.lit(None).cast("string")).alias("department"), "contacts", "with_phone",
    )


def headcount_report(d: Directory) -> DataFrame:
    """Contacts per state, city and department, and those of them with a phone number.

    place_level tells whether a row is about all places, a state or a city, and
    by_department whether it is about one department. A contact with several
    departments counts once in each of them and once in every subtotal; contacts
    without a place or department form groups of their own, with NULL there. Each
    contact is brought down to one row (one per department name) first, so that all
    levels are sums of the finest counts and nothing is counted by distinct ids.
    """
    numbers = d.phones.where(has_text("number")).select("contact_id").distinct().withColumn("has_number", F.lit(True))
    people = (
        d.contacts.select("contact_id")
        .join(address_view(d).select("contact_id", "state", "city"), "contact_id", "left")
        .join(numbers, "contact_id", "left")
        .select("contact_id", "state", "city", F.coalesce("has_number", F.lit(False)).alias("reachable"))
    )
    names = d.departments.select("department_id", F.col("name").alias("department"))
    members = join_known(d.memberships, names, "department_id", "contact_id").select("contact_id", "department").distinct()
    return _by_place(people).unionByName(_by_place(people.join(members, "contact_id", "left"), "department"))


HEADCOUNT_REPORT_SQL = """
WITH people AS (
  SELECT c.contact_id, st.code AS state, ci.name AS city, de.name AS department,
         EXISTS (SELECT 1 FROM dir_phones p WHERE p.contact_id = c.contact_id AND p.number <> '') AS reachable
  FROM dir_contacts c
  LEFT JOIN dir_addresses a ON a.contact_id = c.contact_id
  LEFT JOIN dir_cities ci ON ci.city_id = a.city_id
  LEFT JOIN dir_states st ON st.state_id = ci.state_id
  LEFT JOIN dir_memberships m ON m.contact_id = c.contact_id
  LEFT JOIN dir_departments de ON de.department_id = m.department_id
)
SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS place_level,
       grouping(department) = 0 AS by_department, state, city, department,
       count(DISTINCT contact_id) AS contacts, count(DISTINCT contact_id) FILTER (reachable) AS with_phone
FROM people
GROUP BY GROUPING SETS ((), (state), (state, city), (department), (state, department), (state, city, department))
HAVING count(*) > 0
"""
