"""People recognized by their name and phones: those under several emails, and the owners of rows without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, strip_unicode, trim_spaces
from rolodex.operators.links import components

#: A shorter number is an extension or a slip, which many people share.
LEAST_DIGITS = 5
_NAMED = "name_key IS NOT NULL AND size(phones) > 0"


def _phone(c: str) -> Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= LEAST_DIGITS, digits)


def _name_key() -> Column:
    """Both names stripped and lower-cased, NULL if either is missing."""
    first, last = (F.lower(strip_unicode(c)) for c in ("first_name", "last_name"))
    return F.when(has_text(first) & has_text(last), F.concat_ws(" ", first, last)).alias("name_key")


def _email_key() -> Column:
    return F.nullif(F.lower(trim_spaces("email")), F.lit("")).alias("email_key")


def _phones() -> Column:
    """The row's one or two usable numbers as digits, smallest first."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(_phone("phone1"), _phone("phone2"))))).alias("phones")


def named_phones(rows: DataFrame) -> DataFrame:
    """Distinct (name_key, phones, email_key) of staging rows with both names and a usable phone."""
    return rows.select(_name_key(), _phones(), _email_key()).where(_NAMED).distinct()


def duplicate_people(rows: DataFrame) -> DataFrame:
    """One row per person and email of the people with two or more: (name_key, person_phone, email_key).

    Rows with the same name that share a phone are one person, also through a chain
    of rows; a shared mailbox or switchboard number alone links nobody. A node is a
    name with one phone, and a row with two phones links two nodes, so the links grow
    with the rows however many share a number.
    """
    named = named_phones(rows)
    node = lambda phone: F.struct("name_key", phone.alias("phone"))
    links = named.where(F.size("phones") == 2).select(node(F.col("phones")[0]).alias("a"), node(F.col("phones")[1]).alias("b"))
    of_node = components(links).select("node.*", F.col("component.phone").alias("person_phone"))
    emails = named.where("email_key is not null").select("name_key", F.col("phones")[0].alias("phone"), "email_key").distinct()
    owned = emails.join(of_node, ["name_key", "phone"], "left").select(
        "name_key", F.coalesce("person_phone", "phone").alias("person_phone"), "email_key"
    ).distinct()
    person = ["name_key", "person_phone"]
    several = owned.groupBy(*person).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*person)
    return owned.join(several, person, "left_semi")


def _shared() -> Column:
    """What two rows of one name can share: each phone, and each pair of phones.

    Adding up what is found under the phones counts a row twice that shares both; the pair takes one back.
    """
    one = F.transform("phones", lambda p: F.struct(F.array(p).alias("shared"), F.lit(1).alias("sign")))
    two = F.transform("phones", lambda p: F.transform(
        F.filter("phones", lambda q: q > p), lambda q: F.struct(F.array(p, q).alias("shared"), F.lit(-1).alias("sign"))
    ))
    return F.inline(F.concat(one, F.flatten(two)))


def match_rows_without_email(rows: DataFrame, contacts: DataFrame, phones: DataFrame) -> DataFrame:
    """Whose the staging rows without an email are: (load_id, line_no, candidates, email_key), one row per such line.

    A line belongs to the rows and contacts with its name that share a phone with it.
    `candidates` is the number of their emails and `email_key` the one on most of them,
    the smallest if several are; lines that match nothing have 0 and NULL. Rows are
    counted per name, phone and email before they meet, so a person on very many lines
    costs no more than one on a few.
    """
    staged = rows.select("load_id", "line_no", _name_key(), _phones(), _email_key()).distinct()
    numbers = phones.select("contact_id", _phone("number").alias("phone")).where("phone IS NOT NULL")
    numbers = numbers.groupBy("contact_id").agg(F.array_sort(F.collect_set("phone")).alias("phones"))
    stored = contacts.select("contact_id", _name_key(), _email_key()).join(numbers, "contact_id")
    known = staged.drop("load_id", "line_no").unionByName(stored.drop("contact_id")).where("email_key IS NOT NULL").where(_NAMED)
    known = known.groupBy("name_key", "phones", "email_key").agg(F.count(F.lit(1)).alias("n"))
    known = known.select("name_key", "email_key", "n", _shared()).groupBy("name_key", "shared", "email_key").agg(F.sum("n").alias("n"))

    lost = staged.where("email_key IS NULL").drop("email_key")
    person = ["name_key", "phones"]
    asked = lost.where(_NAMED).select(*person).distinct().select(*person, _shared())
    emails = asked.join(known, ["name_key", "shared"]).groupBy(*person, "email_key").agg(F.sum(F.col("n") * F.col("sign")).alias("n"))
    owners = emails.groupBy(*person).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct(-F.col("n"), F.col("email_key")))["email_key"].alias("email_key")
    )
    # Lines without a name or phone stay out of the join, where they would all meet in one task.
    unnamed = lost.where(f"NOT ({_NAMED})").withColumns({"candidates": F.lit(0), "email_key": F.lit(None).cast("string")})
    return lost.where(_NAMED).join(owners, person, "left").unionByName(unnamed).select(
        "load_id", "line_no", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "email_key"
    )
