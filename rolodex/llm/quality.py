"""Reject documents whose statistics are outliers among those of their language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.llm.tables import WORD_PATTERN, read_table
from rolodex.runtime import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: A text fails outright with fewer words, or with a larger share of words in repeated windows (per cent).
LEAST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
#: A language and source with fewer documents is judged with its whole language, a small language with all.
LEAST_GROUP = 200
#: Documents that the estimate rests on, and the rounds that settle which.
CORE, STEPS = 0.75, 3
#: Smallest standard deviations: most clean texts share the same zero in the last three statistics.
LEAST_SPREAD = (0.05, 0.05, 0.1, 0.1)
#: Squared distance beyond which one normal document in a million lies (chi-square, four degrees).
CUTOFF = 33.4
_AXES = len(LEAST_SPREAD)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source with counts from the whole text; a null text has no words.

    n_words; word_chars, the characters in words; n_symbols; n_lines, lines with
    a word; n_dup_lines, those equal to an earlier one; n_repeat_words, words in
    windows of eight that occur at least twice in the text.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select("doc_id", "lang", "source", "text", words.alias("words"), lines.alias("lines"))
    hashed = F.transform("words", lambda word: F.xxhash64(word))
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashed.alias("hashed"),
    )
    starts = F.when(F.size("hashed") >= WINDOW, F.sequence(F.lit(1), F.size("hashed") - WINDOW + 1))
    windows = counted.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("hashed", i, WINDOW)))).drop("hashed")
    # Only texts with a repeated window are sorted, by hash, so that equal windows are neighbours.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    same = lambda one, other: F.coalesce(one["h"] == F.get("placed", other)["h"], F.lit(False))
    twice = F.filter("placed", lambda one, i: same(one, i - 1) | same(one, i + 1))
    at = placed.withColumn("at", F.array_sort(F.transform(twice, lambda one: one["i"]))).drop("placed")
    reach = F.transform("at", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - i, F.lit(WINDOW))))
    covered = F.aggregate(reach, F.lit(0), lambda total, words: total + words)
    return at.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def _vector() -> list[Column]:
    """Transformed statistics, drawn towards the ordinary for short texts, which vary more."""
    share = lambda part, whole, more: F.sqrt(F.col(part) / (F.col(whole) + more))
    return [
        F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        share("n_symbols", "word_chars", 100), share("n_dup_lines", "n_lines", 5), share("n_repeat_words", "n_words", 50),
    ]


def _estimate(moments: DataFrame, scale: float) -> DataFrame:
    """Mean and lower Cholesky factor of the covariance for each group, from sums of the axes and their products."""
    mean = [F.col(f"s{i}") / F.col("n") for i in range(_AXES)]
    cells: dict[tuple[int, int], Column] = {}
    for i in range(_AXES):
        moments = moments.withColumn(f"m{i}", mean[i])
    for i in range(_AXES):
        for j in range(i + 1):
            cell = scale * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
            cell = cell + LEAST_SPREAD[i] ** 2 if i == j else cell
            for k in range(j):
                cell = cell - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(cell, F.lit(1e-9))) if i == j else cell / F.col(f"l{j}{j}"))
            cells[i, j] = moments[f"l{i}{j}"]
    return moments.select("group", *[f"m{i}" for i in range(_AXES)], *[f"l{i}{j}" for i, j in cells])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i in range(_AXES):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _consistency(core: float) -> float:
    """What the covariance of the nearest `core` of four-dimensional normal data must be multiplied by."""
    low, high = 0.0, 100.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if 1 - math.exp(-x / 2) * (1 + x / 2) < core else (low, x)
    return core / (1 - math.exp(-x / 2) * (1 + x / 2 + x * x / 8))


def outlier_distances(stats: DataFrame, members: DataFrame) -> DataFrame:
    """Add `distance`: how far a document is from its group, by minimum covariance determinant.

    `stats` needs x0 to x3 and `group`, the group that a document is judged with.
    `members` (group, x0 to x3) has all documents of each group, also those that are
    judged with another. From medians and quartiles, each step keeps the CORE nearest
    members of every group and estimates mean and covariance from them alone, which
    never raises the determinant. Members are summed by fine bands of distance, so a
    step is one aggregation, whatever a group's size.
    """
    axes = [f"x{i}" for i in range(_AXES)]
    quartiles = members.groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in axes])
    spread = [F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.35, F.lit(low)) for x, low in zip(axes, LEAST_SPREAD)]
    estimate = quartiles.select(
        "group", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(axes)],
        *[(spread[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(_AXES) for j in range(i + 1)],
    )
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(_AXES)]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in range(_AXES) for j in range(i + 1)]
    nearer = Window.partitionBy("group").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(STEPS):
        band = F.floor(F.log2(1 + _distance()) * 32)
        bands = members.join(stored(estimate, "estimates"), "group").withColumn("band", band).groupBy("group", "band").agg(F.count(F.lit(1)).alias("n"), *sums)
        inner = bands.withColumn("before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
        inner = inner.withColumn("all", F.sum("n").over(Window.partitionBy("group"))).where(F.col("before") < CORE * F.col("all"))
        names = [c for c in bands.columns if c not in ("group", "band")]
        estimate = _estimate(inner.groupBy("group").agg(*[F.sum(c).alias(c) for c in names]), _consistency(CORE))
    return stats.join(stored(estimate, "estimates"), "group").withColumn("distance", _distance())


def judged(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each row: text_statistics, base_failed, distance and kept.

    A document is kept if it has at least LEAST_WORDS words, at most
    MOST_REPEATED % of them in repeated windows, and is no outlier among the
    others of its language and source (null is a value of its own) that pass.
    Where these are fewer than LEAST_GROUP, it is judged among all of its language
    that pass, or among all documents that do. `distance` is null for those that fail.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = stats.where("not base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("of_lang", F.sum("n").over(Window.partitionBy("lang")))
    own, wider = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    levels = F.array(F.concat(F.lit("source "), own), F.concat(F.lit("language "), wider), F.lit("all"))
    level = F.when(F.col("n") >= LEAST_GROUP, 0).when(F.col("of_lang") >= LEAST_GROUP, 1).otherwise(2)
    groups = stored(sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), levels.alias("levels"), F.get(levels, level).alias("group")), "groups")
    vectors = passed.join(groups, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).drop("l", "s")
    vectors = stored(vectors.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "vectors")
    # A document counts in its source, its language and the whole, as far as any document is judged with these.
    members = vectors.select(F.explode("levels").alias("group"), *[f"x{i}" for i in range(_AXES)])
    members = members.join(groups.select("group").distinct(), "group", "left_semi")
    distances = outlier_distances(vectors, members).select(*stats.columns, "distance")
    rest = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return distances.unionByName(rest).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts for the `documents` table."""
    return judged(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
