"""Judge URLs by fixed rules and by association rules mined from labelled pages."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.tables import read_table
from rolodex.runtime import stored

#: Verdict, host and path: a rule holds for its host and all subdomains.
FIXED_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Least share of labelled pages that a rule must hold for, and of these that must be bad.
SUPPORT, CONFIDENCE = 0.005, 0.5
#: Paths that name a page's document: its language, then its number.
DOCUMENT_PATH = r"^/[^/]+/([0-9]+)(?:/|\.html)?$"
_BAD = "label=bad"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add host and path: both empty without `://`; A-Z in the host are lower-cased."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, parts, 2))


def with_tokens(pages: DataFrame) -> DataFrame:
    """Add `tokens`, the distinct signs of a URL: labels of the host, segments of the path, names in the query."""
    named = lambda kind, values: F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(kind + "="), x))
    query = F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    tokens = F.concat(
        named("host", F.array("host")), named("label", F.split("host", r"\.")), named("segment", F.split("path", "/")), named("query", query)
    )
    return pages.withColumn("tokens", F.array_distinct(tokens))


def matched(sets: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """(key, rule) for every rule (rule, antecedent, rarest) whose tokens are all among a row's `tokens`.

    The index has each rule under its rarest token alone, so a token that most
    URLs have brings up only rules that consist of nothing rarer.
    """
    entries = sets.select(key, "tokens", F.explode("tokens").alias("rarest"))
    hits = entries.join(rules, "rarest").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    return hits.select(key, "rule")


def token_items(labelled: DataFrame, support: float) -> DataFrame:
    """(token, item) of the frequent tokens of `labelled` rows (row, tokens); tokens of exactly the same rows are one item.

    Segments that many pages share would otherwise be mined in all combinations,
    which double with each. There are at most as many frequent tokens as a row has on
    average, divided by `support`.
    """
    rows = F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows")
    tokens = labelled.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), rows)
    tokens = stored(tokens.where(F.col("n") >= support * labelled.count()), "tokens")
    return tokens.join(tokens.groupBy("n", "rows").agg(F.min("token").alias("item")), ["n", "rows"]).select("token", "item")


def as_items(sets: DataFrame, key: list[str], items: DataFrame) -> DataFrame:
    """The rows with the items of their `tokens` in place of these; rows without any are left out."""
    tokens = sets.select(*key, F.explode("tokens").alias("token"))
    return tokens.join(F.broadcast(items), "token").groupBy(*key).agg(F.collect_set("item").alias("tokens"))


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(rule, antecedent, rarest, confidence) from `labelled` rows (tokens, bad), by FP-growth over all of them.

    A rule is dropped if a part of its tokens is a rule too, as that one matches
    whatever it would.
    """
    items = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(_BAD)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == _BAD).select(F.array_sort("antecedent").alias("antecedent"), "confidence")
    found = found.withColumn("rule", F.array_join("antecedent", " "))
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rarest = found.select("rule", F.explode("antecedent").alias("token")).join(single, "token")
    rarest = rarest.groupBy("rule").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest"))
    rules = stored(found.join(rarest, "rule"), "rules")
    wider = matched(rules.select(F.col("rule").alias("whole"), F.col("antecedent").alias("tokens")), "whole", rules).where("whole != rule")
    return rules.join(wider.select(F.col("whole").alias("rule")), "rule", "left_anti")


def judged_urls(pages: DataFrame, labelled: DataFrame, key: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page; `labelled` has (key, bad), where `key` is a column of `pages`.

    Of the fixed rules that fit, the longest decides and is named in `rule`.
    Other pages are blocked if a mined rule matches and allowed otherwise. Null
    URLs have no host, path or tokens and are allowed.
    """
    split = with_tokens(with_url_parts(pages.select(*dict.fromkeys(["page_id", "url", key]))))
    labelled = stored(split.join(labelled, key).select(F.monotonically_increasing_id().alias("row"), "tokens", "bad"), "labelled")
    items = token_items(labelled, SUPPORT)
    # Rows without a frequent token still count for the support of the others.
    known = labelled.select("row", "bad").join(as_items(labelled, ["row"], items), "row", "left")
    rules = mined_rules(known.select(F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"), "bad"))
    blocked = matched(as_items(split.where("page_id is not null"), ["page_id", "url"], items), "page_id", rules).select("page_id").distinct().withColumn("verdict", F.lit("block"))
    fitting = [
        F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, host, path in sorted(FIXED_RULES, key=lambda rule: -len(rule[1] + rule[2]))
    ]
    fixed = split.select("page_id", "host", "path", F.coalesce(*fitting).alias("fixed"))
    return fixed.join(blocked, "page_id", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"), F.coalesce("fixed.verdict", "verdict", F.lit("allow")).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the `pages` table. A page is bad where `labels` calls its document toxic or of low quality.

    The document is the one whose number is in the URL's path; a page without
    such a number has no label.
    """
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    number = F.regexp_extract("path", DOCUMENT_PATH, 1).try_cast("long")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    return judged_urls(with_url_parts(pages).withColumn("doc_id", number), labels.select("doc_id", bad.alias("bad")), "doc_id")
