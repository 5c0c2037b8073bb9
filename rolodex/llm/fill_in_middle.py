"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A text is cut between lines. How many it has is counted by one regular
expression, and a second one, made for each row with that row's two cuts as
repeat counts, captures prefix, middle and suffix in a single match. Its groups
are possessive: they never give back a line, so long texts take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm.tables import read_table

#: One line with its end, or the last one without.
UNIT = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Rates:
    """How many documents of a hundred are rearranged, and how many of these begin with the suffix."""

    rearranged: int = 100
    suffix_first: int = 50


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the document and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rates: Rates = Rates(), seed: str = "7") -> DataFrame:
    """Rearrange each document for training a model to fill in a missing middle.

    Returns (doc_id, n, form, prefix_chars, middle_chars, output): the number of
    lines, how the text was written, the lengths of its first two parts in code
    points, and the new text. Form `psm` is prefix, suffix, middle behind their
    markers, `spm` begins with the suffix, and `plain` is the text as it was,
    with null lengths: empty texts, those that hold a marker already, and the
    share that `rates` leaves alone. A null text counts as empty and a null
    doc_id as an empty one. Each row gives one; repeated rows give equal ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second, third, fourth = _draws(F.col("doc_id"), seed)
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    cut = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"),
        F.when((F.col("text") == "") | marked | (third % 100 >= rates.rearranged), "plain")
        .when(fourth % 100 < rates.suffix_first, "spm").otherwise("psm").alias("form"),
    )
    a, b = F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)), F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1))
    groups = F.format_string(rf"\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)([\s\S]*+)\z", a, b - a)
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    written = cut.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", groups, order)))
    prefix, middle, _ = parts(F.col("output"), F.col("form"))
    return written.select("doc_id", "n", "form", F.length(prefix).cast("long").alias("prefix_chars"), F.length(middle).cast("long").alias("middle_chars"), "output")


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; null for a plain one."""
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    last = {"psm": F.substring_index(front, SUFFIX, -1), "spm": F.substring_index(front, PREFIX, -1)}
    head = {
        "psm": F.substring_index(F.substring_index(front, SUFFIX, 1), PREFIX, -1),
        "spm": F.substring_index(F.substring_index(front, PREFIX, 1), SUFFIX, -1),
    }
    psm, known = form == "psm", form != "plain"
    return (
        F.when(known, F.when(psm, head["psm"]).otherwise(last["spm"])),
        F.when(known, middle),
        F.when(known, F.when(psm, last["psm"]).otherwise(head["spm"])),
    )


def restored(output: Column, form: Column) -> Column:
    """The text as it was before `fill_in_middle`."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form)))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table cut for filling in, with hashes in place of the new and the restored texts."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
