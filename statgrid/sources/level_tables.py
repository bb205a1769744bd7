"""Published chart tables headed by level of study and year, as CSV texts in long or wide layout.

Long tables have a row per level and year; wide ones a row per level and a
column per year.  Texts are read with quote-aware patterns, so a quoted level
may hold commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = "level of study"
YEAR_NAMES = ("academic year", "year")
NUMBER = "number"
YEAR_COLUMN = r"\A[0-9]{4}/[0-9]{2}\z"

# A record ends at a line break outside quotes; a cell follows a comma outside quotes.
RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'
CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_rows(text: Column) -> Column:
    """The non-empty records of a CSV text, each an array of unquoted cells."""
    records = F.regexp_extract_all(F.regexp_replace(text, "^\ufeff", ""), F.lit(RECORD), 0)

    def plain(cell: Column) -> Column:
        inside = F.substring(cell, F.lit(2), F.length(cell) - 2)
        return F.when(cell.startswith('"'), F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(cell)

    def cells(record: Column) -> Column:
        line = F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", ""))
        return F.transform(F.regexp_extract_all(line, F.lit(CELL), 1), plain)

    return F.transform(records, cells)


def scan_level_tables(texts: DataFrame) -> DataFrame:
    """Find the header of each text (``body``) by its names and say which required columns are missing.

    Adds ``names`` (lower-cased header), ``data`` (the records below it) and
    ``missing``; the table can be read where ``missing`` is empty.  The header
    is the first record with a level column and either a year and a number
    column or a column per year; without one, the first with any required name.
    """
    name = lambda row: F.transform(row, lambda c: F.lower(F.trim(c)))
    has = lambda row, *wanted: F.arrays_overlap(row, F.array(*[F.lit(w) for w in wanted]))
    wide = lambda row: F.exists(row, lambda c: c.rlike(YEAR_COLUMN))
    whole = lambda row: has(row, LEVEL) & ((has(row, *YEAR_NAMES) & has(row, NUMBER)) | wide(row))
    df = texts.withColumn("_rows", csv_rows(F.coalesce("body", F.lit("")))).withColumn("_names", F.transform("_rows", name))
    first = lambda test: F.array_position(F.transform("_names", test), True)
    df = df.withColumn("_at", F.coalesce(
        F.nullif(first(whole), F.lit(0)), F.nullif(first(lambda r: has(r, LEVEL, NUMBER, *YEAR_NAMES)), F.lit(0))
    ).cast("int"))
    df = df.withColumn("names", F.coalesce(F.get("_names", F.col("_at") - 1), F.array().cast("array<string>")))
    names = F.col("names")
    missing = F.array_compact(F.array(
        F.when(~has(names, LEVEL), F.lit("Level of study")),
        F.when(~wide(names) & ~has(names, *YEAR_NAMES), F.lit("Academic Year")),
        F.when(~wide(names) & ~has(names, NUMBER), F.lit("Number")),
    ))
    data = F.when(F.col("_at").isNotNull(), F.slice("_rows", F.col("_at") + 1, F.greatest(F.size("_rows") - F.col("_at"), F.lit(0))))
    return df.withColumn("data", data).withColumn("missing", missing).drop("_rows", "_names", "_at", "body")


def level_numbers(scanned: DataFrame) -> DataFrame:
    """``level_of_study, academic_year, number`` of every cell of the readable tables that holds a whole number."""
    rows = scanned.where(F.size("missing") == 0).select("names", F.explode("data").alias("row"))
    at = lambda *wanted: F.get("row", F.array_position(F.transform("names", lambda n: n.isin(*wanted)), True).cast("int") - 1)
    point = lambda year, number: F.struct(year.alias("academic_year"), number.alias("text"))
    by_column = F.filter(F.arrays_zip("names", "row"), lambda c: c["names"].rlike(YEAR_COLUMN))
    points = F.when(F.array_contains("names", NUMBER), F.array(point(at(*YEAR_NAMES), at(NUMBER)))).otherwise(
        F.transform(by_column, lambda c: point(c["names"], c["row"]))
    )
    found = rows.select(at(LEVEL).alias("level_of_study"), F.explode(points).alias("p"))
    number = F.replace(F.trim("p.text"), F.lit(",")).try_cast("bigint")
    return found.select("level_of_study", F.trim("p.academic_year").alias("academic_year"), number.alias("number")).where(
        "number IS NOT NULL AND level_of_study IS NOT NULL"
    )
