"""CSV uploads stored as numbered lines, parsed in the PostgreSQL CSV dialect.

Comma separates, '"' quotes, '""' inside quotes is one quote, and commas and
line breaks inside quotes are data. An unquoted empty field is NULL and '""'
is ''. Nothing is trimmed; backslashes are plain text.

Record boundaries depend on quote parity across lines, which is a running
count over a file. A window over a whole file would put a very large upload
in one task, so the running count is a two-level scan: lines are cut into
fixed-size blocks, each block is summarised by a partial aggregation, a small
window over the block summaries gives each block's starting state, and each
line adds its position inside its block.

Files are judged before any record is put together: the number of fields of
a record is a sum over its lines, so a stray quote that turns the rest of a
large upload into one record costs an aggregation, not a task that holds it.
Only records of accepted files are joined from their lines, and split and
unquoted with JVM regular expressions. Most records are one line, which is a
record as it stands; only the lines of the others are gathered.

`file_lines` reads uploads that are still files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.model import STAGING_COLUMNS
from rolodex.runtime import stored

# Lines per block of the two-level running count.
BLOCK_LINES = 4096
# The dialect's limit for the text of one record, in characters.
LONGEST_RECORD = 2**30 - 1
# A field: quoted segments and unquoted text without comma or quote, in any mix.
# Possessive quantifiers keep the matcher from recursing once per character on long fields.
FIELD_RE = r'\G,((?:"(?:[^"]++|"")*+"|[^,"]++)*+)'
QUOTED_SEGMENT_RE = r'"((?:[^"]++|"")*+)"'
# From an opening quote to the next one or the end of the line.
IN_QUOTES_RE = r'"[^"]*+(?:"|\z)'


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _lines_and_blocks(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with the quote parity inside their block, and each block's state at its start."""
    lines = csv_lines.select(
        "file_name", "line_no", "line",
        F.floor(F.col("line_no") / BLOCK_LINES).alias("block"),
        (_count(F.col("line"), '"') % 2).cast("int").alias("q"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Parity of quotes from the block start to the end of this line.
    lines = lines.withColumn("local_parity", (F.sum("q").over(in_block) % 2).cast("int"))
    # Per block: its total parity and its record ends for either starting parity.
    blocks = lines.groupBy("file_name", "block").agg(
        (F.sum("q") % 2).cast("int").alias("block_parity"),
        F.count_if(F.col("local_parity") == 0).alias("ends_if_even"),
        F.count_if(F.col("local_parity") == 1).alias("ends_if_odd"),
    )
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start_parity = F.coalesce(F.sum("block_parity").over(before) % 2, F.lit(0)).cast("int")
    blocks = blocks.withColumn("start_parity", start_parity)
    blocks = blocks.withColumn(
        "ends", F.when(F.col("start_parity") == 0, F.col("ends_if_even")).otherwise(F.col("ends_if_odd"))
    ).withColumn("ends_before", F.coalesce(F.sum("ends").over(before), F.lit(0)))
    return lines, blocks.select("file_name", "block", "start_parity", "ends_before")


def _numbered(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The lines of the given blocks with record_no, which counts a file's records from 0 (the header).

    `is_end` marks the last line of a record, `in_quotes` a line that starts inside quotes, `alone` a whole record.
    """
    lines = lines.join(blocks, ["file_name", "block"])
    parity = (F.col("start_parity") + F.col("local_parity")) % 2
    lines = lines.withColumn("is_end", parity == 0).withColumn("in_quotes", (parity + F.col("q")) % 2 == 1)
    lines = lines.withColumn("alone", F.coalesce(F.col("is_end") & ~F.col("in_quotes"), F.lit(False)))
    ends_so_far = F.sum(F.col("is_end").cast("int")).over(
        Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    return lines.withColumn("record_no", F.col("ends_before") + F.coalesce(ends_so_far, F.lit(0)))


def _refused(numbered: DataFrame) -> DataFrame:
    """(file_name, line_no, record_no, n_fields) of the first bad record of each file that has one."""
    opened = F.when(F.col("in_quotes"), F.concat(F.lit('"'), F.col("line"))).otherwise(F.col("line"))
    outside = F.when(F.contains(opened, F.lit('"')), F.regexp_replace(opened, F.lit(IN_QUOTES_RE), F.lit(""))).otherwise(F.col("line"))
    separators = _count(outside, ",")
    lines = numbered.select(
        "file_name", "record_no", "line_no", separators.cast("long").alias("separators"),
        F.col("is_end").alias("closed"), (F.length("line") + 1).cast("long").alias("length"), "alone",
    )
    shapes = lines.where("not alone").groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("line_no"), F.sum("separators").alias("separators"),
        F.max("closed").alias("closed"), F.sum("length").alias("length"),
    ).unionByName(lines.where("alone").drop("alone"))
    whole = F.col("closed") & (F.col("length") - 1 <= LONGEST_RECORD)
    n_fields = F.when(whole, F.col("separators") + 1).otherwise(-1).cast("int")
    wrong = (n_fields == -1) | ((F.col("record_no") > 0) & (n_fields != len(STAGING_COLUMNS)))
    return (
        shapes.where(wrong).groupBy("file_name")
        .agg(F.min(F.struct("record_no", "line_no", n_fields.alias("n_fields"))).alias("b"))
        .select("file_name", "b.line_no", "b.record_no", "b.n_fields")
    )


def _fields(numbered: DataFrame) -> DataFrame:
    """(file_name, record_no, fields) of each data record, the fields still quoted."""
    data = numbered.where("record_no > 0")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    recs = data.where("not alone").groupBy("file_name", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text")
    ).unionByName(data.where("alone").select("file_name", "record_no", F.col("line").alias("text")))
    # A carriage return ending a record (CRLF files) is not data.
    text = F.regexp_replace("text", F.lit("\r\\z"), F.lit(""))
    recs = recs.withColumn("text", text)
    # Text without quotes is only split, which is cheaper than matching.
    matched = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_RE), 1)
    fields = F.when(F.contains("text", F.lit('"')), matched).otherwise(F.split("text", ","))
    return recs.select("file_name", "record_no", fields.alias("fields"))


def _unquote(field):
    inner = F.regexp_replace(field, F.lit(QUOTED_SEGMENT_RE), F.lit("$1"))
    value = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None).cast("string")).when(F.contains(field, F.lit('"')), value).otherwise(field)


def csv_scan(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse uploads into staging rows; returns (accepted rows, refused files).

    Accepted: file_name, record_no (data records from 1) and the eleven
    staging columns. Refused: file_name, the first line and the number of
    the first record whose field count is not eleven, with that count. It is
    -1 when the record has an unclosed quote or is longer than the dialect
    allows; a header counts only then.
    """
    # Both are stored, since the lines are read to judge the files and for their records, and so are the verdicts.
    numbered = stored(_numbered(*_lines_and_blocks(csv_lines)), "numbered-lines")
    refused = stored(_refused(numbered), "refused-files")
    accepted = _fields(numbered.join(F.broadcast(refused.select("file_name")), "file_name", "left_anti"))
    rows = accepted.select(
        "file_name", F.col("record_no").cast("long").alias("record_no"),
        *[_unquote(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(STAGING_COLUMNS)],
    )
    return rows, refused


def without_records(csv_lines: DataFrame, records: DataFrame) -> DataFrame:
    """The upload lines that belong to none of `records` (file_name, record_no); kept lines keep their numbers."""
    lines, blocks = _lines_and_blocks(csv_lines)
    kept = _numbered(lines, blocks).join(records.select("file_name", "record_no"), ["file_name", "record_no"], "left_anti")
    return kept.select("file_name", "line_no", "line")


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered lines (file_name, line_no, line) of the CSV files in a folder.

    Large files are read in splits. A line's number is its place in its split
    plus the lines of the splits before, so no task reads a whole file.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    line_no = F.col("at") - F.col("first") + F.col("lines_before") + 1
    return lines.join(splits, ["file_name", "split"]).select("file_name", line_no.alias("line_no"), "line")
