"""Column expressions for cleaning and checking contact text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space; request bodies are
# stripped with these at both ends before their length and pattern checks.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# A stored or loaded state code: exactly two capital letters A-Z.
CLEAN_STATE_RE = r"\A[A-Z]{2}\z"
# A state code in a request or in the states table: two ASCII letters, any case.
STATE_CODE_RE = r"\A[A-Za-z]{2}\z"

# Characters allowed in the dot-atom local part of an email address.
LOCAL_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
DOMAIN_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_RE = rf"\A{LOCAL_ATOM}(?:\.{LOCAL_ATOM})*@(?:{DOMAIN_LABEL}\.)+{DOMAIN_LABEL}\z"
# Top-level domain labels reserved for special use, which email validation refuses.
RESERVED_TLDS = ["arpa", "invalid", "local", "localhost", "onion", "test"]
MAX_LOCAL_LENGTH = 64
MAX_EMAIL_LENGTH = 254


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(col_(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only U+0020 spaces."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def has_text(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space at both ends, as request validation does."""
    # A run of spaces inside the text is tried once, from its start, not from each of its spaces.
    return F.regexp_replace(col_(c), F.lit(f"^{UNICODE_SPACE}+|(?<!{UNICODE_SPACE}){UNICODE_SPACE}++\\z"), F.lit(""))


def is_clean_state(c: str | Column) -> Column:
    """Exactly two capitals A-Z (NULL counts as not valid)."""
    return F.coalesce(col_(c).rlike(CLEAN_STATE_RE), F.lit(False))


def is_state_code(c: str | Column) -> Column:
    """Exactly two ASCII letters in either case (NULL counts as not valid)."""
    return F.coalesce(col_(c).rlike(STATE_CODE_RE), F.lit(False))


def email_ok(c: str | Column) -> Column:
    """Syntax check of an already stripped email; NULL counts as not valid."""
    c = col_(c)
    local = F.substring_index(c, "@", 1)
    tld = F.lower(F.substring_index(c, ".", -1))
    # The pattern recurses for each label, so it must never see a long text.
    ok = F.when(F.length(c) <= MAX_EMAIL_LENGTH, c.rlike(EMAIL_RE) & (F.length(local) <= MAX_LOCAL_LENGTH) & ~tld.isin(*RESERVED_TLDS))
    return F.coalesce(ok, F.lit(False))


def email_normalized(c: str | Column) -> Column:
    """Local part kept, domain lower-cased; NULL when the email is not valid."""
    c = col_(c)
    norm = F.concat(F.substring_index(c, "@", 1), F.lit("@"), F.lower(F.substring_index(c, "@", -1)))
    return F.when(email_ok(c), norm)


def path_decode(c: str | Column) -> Column:
    """Percent-decode a URL path segment; '+' stays '+' and bad escapes stay as sent."""
    c = col_(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def query_decode(c: str | Column) -> Column:
    """Decode a URL query value, where '+' means a space."""
    c = col_(c)
    return F.coalesce(F.try_url_decode(c), c)


def query_param(query: str | Column, name: str) -> Column:
    """First value of a query-string parameter, name and value URL-decoded; NULL if absent."""
    pairs = F.split(F.coalesce(col_(query), F.lit("")), "&")
    hits = F.filter(pairs, lambda p: query_decode(F.split_part(p, F.lit("="), F.lit(1))) == F.lit(name))
    first = F.get(hits, 0)
    value = F.when(F.instr(first, "=") > 0, F.substring(first, F.instr(first, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    return F.when(first.isNotNull(), query_decode(value))


def null_if_empty(c: str | Column) -> Column:
    return F.nullif(col_(c), F.lit(""))
