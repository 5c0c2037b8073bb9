"""Request log parsing: routes, path emails, query parameters and JSON bodies.

Bodies are parsed with Spark's VARIANT functions (`try_parse_json`,
`variant_get`, `schema_of_variant`), so each value's JSON type is known and a
number sent where text is expected can be told apart from a string. Only the
keys of the route's fixed schema are read; nothing is inferred.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import path_decode, query_param

# Body fields of each write route, as the request models define them.
ROUTE_FIELDS: dict[str, list[str]] = {
    "POST /companies": ["name"],
    "POST /departments": ["name"],
    "POST /states": ["code", "name"],
    "POST /cities": ["name", "state_code"],
    "POST /contacts": ["first_name", "last_name", "email", "company", "department"],
    "PUT /contacts/{email}": ["first_name", "last_name", "email", "company", "department"],
    "POST /addresses": ["email", "address", "zip", "city", "state"],
    "POST /phones": ["email", "kind", "number"],
}

BODY_FIELDS = [
    "name", "code", "state_code", "first_name", "last_name", "email", "company",
    "department", "address", "zip", "city", "state", "kind", "number",
]

# Read routes whose last path segment is an email.
EMAIL_PATH_PREFIXES = ["/contacts/", "/addresses/", "/phones/"]


def route_of(method: Column, path: Column) -> Column:
    """Method and path, with an email segment shown as '{email}'."""
    shown = path
    for prefix in EMAIL_PATH_PREFIXES:
        shown = F.when(path.startswith(prefix), F.lit(prefix + "{email}")).otherwise(shown)
    return F.concat_ws(" ", method, shown)


def path_email(path: Column) -> Column:
    """The percent-decoded email segment of an email path, else NULL."""
    out = F.lit(None).cast("string")
    for prefix in EMAIL_PATH_PREFIXES:
        rest = F.substring(path, len(prefix) + 1, 1 << 30)
        out = F.when(path.startswith(prefix), path_decode(rest)).otherwise(out)
    return out


def with_routes(api_calls: DataFrame) -> DataFrame:
    """Add route and decoded path email to every call."""
    return api_calls.withColumns({
        "route": route_of(F.col("method"), F.col("path")),
        "path_email": path_email(F.col("path")),
    })


def _object_body(body: Column) -> Column:
    """The body as a VARIANT object if it is exactly one complete JSON object, else NULL.

    Of a key that repeats, the last value counts. The body is parsed as the first element of an array whose second and last
    is the body's own hash, so whatever follows the object moves or loses it.
    """
    arr = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    first = F.try_variant_get(arr, "$[0]", "variant")
    alone = F.try_variant_get(arr, "$[2]", "variant").isNull()
    one = alone & F.coalesce(F.try_variant_get(arr, "$[1]", "string") == F.md5(body), F.lit(False))
    is_obj = F.schema_of_variant(first).startswith("OBJECT")
    return F.when(arr.isNotNull() & one & is_obj, first)


def parse_writes(api_calls: DataFrame) -> DataFrame:
    """One row per POST or PUT call with its route's body fields as text.

    object: the body is exactly one JSON object. typed: no field of the route's
    schema holds a value other than a string or null (NULL when not an
    object). A field holds the string as sent, NULL when absent, null, not a
    string, or not in the route's schema. target_email: decoded PUT path email.
    """
    # Without this setting Spark refuses objects in which a key repeats.
    api_calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    writes = with_routes(api_calls.filter(F.col("method").isin("POST", "PUT")))
    v = _object_body(F.col("body"))
    writes = writes.withColumn("_v", v)
    fields: dict[str, Column] = {}
    bad_types: list[Column] = []
    for name in BODY_FIELDS:
        routes = [r for r, fs in ROUTE_FIELDS.items() if name in fs]
        in_schema = F.col("route").isin(*routes)
        raw = F.try_variant_get(F.col("_v"), f"$.{name}", "variant")
        kind = F.schema_of_variant(raw)
        is_text = kind == F.lit("STRING")
        fields[name] = F.when(in_schema & is_text, F.try_variant_get(F.col("_v"), f"$.{name}", "string"))
        bad_types.append(in_schema & raw.isNotNull() & ~is_text & (kind != F.lit("VOID")))
    typed = ~F.coalesce(functools.reduce(lambda a, b: a | b, bad_types), F.lit(False))
    return writes.select(
        "seq", "route", "received_at",
        F.col("_v").isNotNull().alias("object"),
        F.when(F.col("_v").isNotNull(), typed).alias("typed"),
        *[fields[n].alias(n) for n in BODY_FIELDS],
        F.when(F.col("method") == "PUT", F.col("path_email")).alias("target_email"),
    )


def json_requests(api_calls: DataFrame) -> DataFrame:
    """Typed request bodies of every write call, without the arrival time."""
    return parse_writes(api_calls).drop("received_at")


def parse_reads(api_calls: DataFrame) -> DataFrame:
    """One row per GET call with route, path email and the known query parameters."""
    reads = with_routes(api_calls.filter(F.col("method") == "GET"))
    return reads.select(
        "seq", "route", "path", "path_email",
        query_param(F.col("query"), "limit").alias("limit_text"),
        query_param(F.col("query"), "offset").alias("offset_text"),
        query_param(F.col("query"), "state").alias("state_param"),
    )
