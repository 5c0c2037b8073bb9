"""Company names that are probably one company spelled differently.

Names are compared in a plain form of letters and digits only, and may differ by
one edit per ten characters. Pairs are found without comparing all names:

* Forms under 30 characters may differ by two edits at most. Two such forms have a
  text in common that is left of each after deleting as many characters, so each
  form is joined on all its texts with up to two characters deleted. Few forms
  share such a text unless they are similar, however many names end in
  'Logistics Inc'.
* Longer forms are joined on their rarest grams. One edit changes at most GRAM
  grams, so two forms within d edits share one of their GRAM * d + 1 rarest.

Both searches miss nothing, and every pair found is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import trim_spaces

#: Plain forms may differ by one edit for so many characters of the longer one.
CHARACTERS_PER_EDIT = 10
#: Forms of this length or more may differ by more than two edits.
LONG = 3 * CHARACTERS_PER_EDIT
GRAM = 5


def _shortened(text: Column) -> Column:
    """All texts with one character of `text` deleted."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _close(keyed: DataFrame) -> DataFrame:
    """Pairs of forms (a < b) that share a key and are within their distance."""
    a, b = keyed.withColumnRenamed("form", "a"), keyed.withColumnRenamed("form", "b")
    limit = F.floor(F.greatest(F.length("a"), F.length("b")) / CHARACTERS_PER_EDIT).cast("int")
    pairs = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= limit))
    return pairs.select("a", "b", F.levenshtein("a", "b").alias("distance"), limit.alias("limit")).where("distance <= limit").drop("limit").distinct()


def _short_pairs(forms: DataFrame) -> DataFrame:
    once = _shortened(F.col("form"))
    texts = F.concat(F.array("form"), once, F.when(F.col("edits") > 1, F.flatten(F.transform(once, _shortened))).otherwise(F.array().cast("array<string>")))
    short = forms.where((F.col("edits") > 0) & (F.length("form") < LONG))
    return _close(short.select("form", F.explode(F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t)))).alias("key")))


def _long_pairs(forms: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(1), F.length("form") - GRAM + 1)
    grams = forms.where(F.col("edits") >= LONG // CHARACTERS_PER_EDIT).select(
        "form", "edits", F.explode(F.transform(starts, lambda i: F.substring("form", i, F.lit(GRAM)))).alias("gram")
    )
    # A gram that a form repeats counts as several: its first, its second and so on.
    counted = grams.groupBy("form", "edits", "gram").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.select("form", "edits", F.explode(F.transform(F.sequence(F.lit(1), "n"), lambda i: F.xxhash64("gram", i))).alias("key"))
    rarity = counted.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.join(rarity, "key").groupBy("form", "edits").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("keys"))
    rarest = F.slice("keys", F.lit(1), F.col("edits") * GRAM + 1)
    return _close(ordered.select("form", F.explode(rarest["key"]).alias("key")).distinct())


def similar_companies(*names: DataFrame) -> DataFrame:
    """Pairs of different names that are probably one company: (name_a, name_b, distance), name_a the smaller.

    Each of `names` is a table with one column. Names are trimmed of spaces; those
    without a letter or digit are left out. Case, spaces and punctuation never add
    distance. `distance` counts edits between the plain forms, at most one for ten
    characters of the longer.
    """
    every = names[0]
    for more in names[1:]:
        every = every.union(more)
    every = every.toDF("name").select(trim_spaces("name").alias("name")).distinct()
    plain = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd}]", "")
    every = every.withColumn("form", plain).where("form != ''")
    # A form's partner may be longer and so allow more edits: of its 10 d characters, at least 9 d are the form's own.
    edits = F.floor(F.length("form") / (CHARACTERS_PER_EDIT - 1)).cast("int")
    forms = every.select("form").distinct().withColumn("edits", edits)
    alike = _short_pairs(forms).union(_long_pairs(forms)).distinct()
    left, right = every.toDF("name_a", "a"), every.toDF("name_b", "b")
    spelled = left.join(right, F.col("a") == F.col("b")).where("name_a < name_b").select("name_a", "name_b", F.lit(0).alias("distance"))
    edited = alike.join(left, "a").join(right, "b").select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance")
    return spelled.unionByName(edited)
