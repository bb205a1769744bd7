"""Scanning uploaded published CSV files into clean tables.

A published file is one table for one academic year: a preamble (title,
subtitle, reference id, filters), blank lines, a quoted header, quoted data
rows and a footer.  Files arrive as rows of ``raw_files`` (``file_id``,
``upload_id``, ``file_name``, ``uploaded_at``, ``body``).

Design: every file is cleaned *inside its own row*.  The body is split into
an array of lines and the header search, cell split, padding, column drops,
footer removal, empty-row/column removal and de-duplication are all array
expressions (``transform``/``filter``/``aggregate``).  No step needs to see
two files at once, so the whole scan is a map-only stage after the single
"latest upload per file name" selection; the long cell table comes from one
``posexplode`` at the end.  The only per-row limit is that one body must fit
in a task's memory, which holds for published tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statgrid.functions.text import json_object
from statgrid.session import written

# Footer prefixes of the first cell of the last row, tested once each, in this order.
FOOTER_PREFIXES = ("Total", "Grand Total", "Source:")

# Header columns dropped as identifiers when their name contains one of these (case-sensitive).
ID_COLUMN_MARKERS = ("UKPRN", "Code")
# The identifier column that holds provider numbers.
NUMBER_COLUMN = "UKPRN"

# The provider column is the first whose lower-cased name matches this.
PROVIDER_COLUMN_PATTERN = "institution|provider|university|college"

# Line that carries the embedded metadata of an already-cleaned file.
METADATA_PREFIX = "#METADATA:"

METADATA_SCHEMA = "title STRING, academic_year STRING, original_filename STRING"
METADATA_YEAR_PATTERN = r'"academic_year":\s*"([^"]*)"'

# A preamble line naming the academic year, e.g. ",Academic year,2022/23".
PREAMBLE_YEAR_PATTERN = r"[,:]\s*Academic year\s*,\s*(20\d{2}/\d{2})"

# Academic year written into a file name, e.g. "2013-14", "2013_14", "2013.14".
FILE_NAME_YEAR_PATTERN = r"(\d{4})[.\-&_](\d{2})"

# Preamble markers of the expected file structure (case-sensitive).
STRUCTURE_MARKERS = ("Title:", "Data source:", "Subtitle:")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "\\'") + "'" for v in values)


def latest_uploads(raw: DataFrame) -> DataFrame:
    """Keep only the current upload of each file name.

    The current upload is the one with the greatest ``uploaded_at``, then the
    greatest ``file_id``.  The choice is made on the narrow
    ``(file_name, uploaded_at, file_id)`` projection with a partial (map-side)
    ``max`` aggregate, so a name uploaded very many times never sends its
    bodies to one reducer; bodies then meet the winners in a join on the
    unique ``file_id``.  The winners are written first: while their number is
    unknown, Spark shuffles all bodies before it finds the list small enough to
    be broadcast.
    """
    winners = (
        raw.select("file_name", "uploaded_at", "file_id")
        .groupBy("file_name")
        .agg(F.max(F.struct("uploaded_at", "file_id")).alias("k"))
        .select(F.col("k.file_id").alias("file_id"))
    )
    return raw.join(written(winners, "current-uploads"), "file_id", "left_semi")


def body_lines(body: Column) -> Column:
    """Lines of a body split at CRLF or LF, leading byte-order marks removed."""
    return F.split(F.regexp_replace(F.coalesce(body, F.lit("")), "^\ufeff+", ""), "\r?\n", -1)


def _let(value: str, var: str, body: str) -> str:
    """SQL that evaluates ``value`` once and binds it to ``var`` inside ``body``.

    The whole cleaning is one expression built from nested bindings, so the
    optimizer never copies an intermediate array into several consumers.
    """
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _line_cells(line: str) -> str:
    """SQL for the cells of a line: commas with an even number of double quotes behind them separate cells.

    These commas become line breaks, which no line holds, so the line is gone
    through once and not once for each comma.
    """
    outside = "transform(_T, (t, i) -> CASE WHEN (size(_T) - i) % 2 = 1 THEN replace(t, ',', '\\n') ELSE t END)"
    return _let(f"split({line}, '\"', -1)", "_T", f"split(array_join({outside}, '\"'), '\\n', -1)")


def _marker_test(v: str) -> str:
    lo = f"lower({v})"
    return (
        f"(instr({lo}, '\"he provider\"') > 0 OR instr({lo}, '\"ukprn\"') > 0"
        f" OR instr({lo}, '\"academic year\"') > 0"
        f" OR (instr({lo}, 'provider') > 0 AND (instr({lo}, 'ukprn') > 0 OR instr({lo}, 'code') > 0)))"
    )


def parse_sql(lines: str = "lines") -> str:
    """SQL for the cleaned form of one file from its array of ``lines``.

    Result struct: ``n_lines``, ``header_line`` (1-based, null when that line
    does not exist), ``rule``, ``header`` (cells before any drop),
    ``columns`` (cleaned names in file order), ``rows`` (cleaned data rows as
    ``array<array<string>>`` aligned with ``columns``), ``provider_idx``
    (0-based provider column, null without columns) and ``numbers`` (the
    distinct pairs of a row's provider and its provider number).
    """
    id_test = " OR ".join(f"instr(_H[i], '{m}') > 0" for m in ID_COLUMN_MARKERS)
    shape = (
        f"array_position(transform(_L, (l, i) -> i >= 6 AND instr(l, ',') > 0 AND instr(l, '\"') > 0"
        f" AND size({_line_cells('l')}) >= 3), true)"
    )
    head = (
        "named_struct("
        "'n', size(_L) - CASE WHEN size(_L) > 1 AND element_at(_L, -1) = '' THEN 1 ELSE 0 END, "
        f"'meta', startswith(_L[0], '{METADATA_PREFIX}'), "
        f"'marker', array_position(transform(_L, l -> {_marker_test('l')}), true))"
    )
    # The shape test splits every line, so it only runs when no marker line exists.
    by_shape = _let(
        shape,
        "_S",
        "CASE WHEN _S > 0 THEN named_struct('hl', CAST(_S AS INT), 'rule', 'shape')"
        " ELSE named_struct('hl', 11, 'rule', 'default') END",
    )
    pick = (
        "CASE WHEN _A.meta THEN named_struct('hl', 2, 'rule', 'metadata')"
        " WHEN _A.marker > 0 THEN named_struct('hl', CAST(_A.marker AS INT), 'rule', 'marker')"
        f" ELSE {by_shape} END"
    )
    chosen = _let(
        pick,
        "_Q",
        "named_struct('n', _A.n, 'hl', CASE WHEN _Q.hl <= _A.n THEN _Q.hl END, 'rule', _Q.rule)",
    )
    header = (
        f"coalesce(CASE WHEN _B.hl IS NOT NULL THEN transform({_line_cells('_L[_B.hl - 1]')},"
        " c -> btrim(c, '\" ')) END, array())"
    )
    rows0 = (
        "transform(filter(transform(filter("
        "CASE WHEN _B.hl IS NULL THEN array() ELSE slice(_L, _B.hl + 1, greatest(_B.n - _B.hl, 0)) END,"
        " l -> NOT l RLIKE '(?U)^\\\\s*$'),"
        f" l -> transform({_line_cells('l')}, c -> nullif(btrim(c, '\" '), ''))),"
        " r -> size(r) <= size(_H)),"
        " r -> concat(r, array_repeat(CAST(NULL AS STRING), size(_H) - size(r))))"
    )
    keep1 = f"filter(sequence(0, size(_H)), i -> i < size(_H) AND NOT ({id_test}))"
    footer = (
        f"aggregate(array({_sql_list(FOOTER_PREFIXES)}), transform(_R0, r -> transform(_K1, i -> r[i])), (acc, p) -> "
        "CASE WHEN coalesce(startswith(try_element_at(try_element_at(acc, -1), 1), p), false)"
        " THEN slice(acc, 1, size(acc) - 1) ELSE acc END)"
    )
    non_empty = "filter(_R1, r -> exists(r, c -> c IS NOT NULL))"
    keep2 = "filter(sequence(0, size(_K1)), j -> j < size(_K1) AND exists(_R2, r -> r[j] IS NOT NULL))"
    provider = (
        f"CASE WHEN size(_C) > 0 THEN greatest(array_position(transform(_C,"
        f" n -> lower(n) RLIKE '{PROVIDER_COLUMN_PATTERN}'), true), 1) - 1 END"
    )
    # Provider numbers are not kept as a column; rows after the last kept one are the footer.
    numbers = _let(
        f"named_struct('p', _K2[CAST({provider} AS INT)], 'u', CAST(array_position(_H, '{NUMBER_COLUMN}') AS INT) - 1)",
        "_V",
        "transform(filter(sequence(0, size(_R1)), i -> i < size(_R1) AND _R0[i][_V.u] IS NOT NULL"
        " AND exists(_K2, k -> k != _V.p AND _R1[i][k] IS NOT NULL)),"
        " i -> named_struct('provider', _R1[i][_V.p], 'number', _R0[i][_V.u]))",
    )
    numbers = f"CASE WHEN size(_C) > 0 AND array_contains(_H, '{NUMBER_COLUMN}') THEN array_distinct({numbers}) ELSE array() END"
    # Rows are compared as text, which is read back only where some repeat.
    rows = _let(
        "transform(_R2, r -> transform(_K2, j -> r[j]))",
        "_R3",
        _let(
            "array_distinct(transform(_R3, r -> to_json(r)))",
            "_D",
            "CASE WHEN size(_D) = size(_R3) THEN _R3 ELSE transform(_D, k -> from_json(k, 'array<string>')) END",
        ),
    )
    result = _let(
        "transform(_K2, j -> _H[_K1[j]])",
        "_C",
        "named_struct('n_lines', _B.n, 'header_line', _B.hl, 'rule', CASE WHEN _B.hl IS NOT NULL THEN _B.rule END,"
        " 'header', CASE WHEN _B.hl IS NOT NULL THEN _H END, 'columns', _C,"
        f" 'rows', {rows},"
        f" 'provider_idx', CAST({provider} AS INT), 'numbers', {numbers})",
    )
    body = _let(keep2, "_K2", result)
    body = _let(non_empty, "_R2", body)
    body = _let(footer, "_R1", body)
    body = _let(keep1, "_K1", body)
    body = _let(rows0, "_R0", body)
    body = _let(header, "_H", body)
    body = _let(chosen, "_B", body)
    body = _let(head, "_A", body)
    return _let(lines, "_L", body)


def cells_sql(parsed: str = "parsed") -> str:
    """SQL for the long cells of one parsed file: ``array<struct<row_no, provider, column_name, value_str>>``."""
    return _let(
        parsed,
        "_P",
        "flatten(transform(_P.rows, (r, i) -> transform(filter(sequence(0, size(r) - 1),"
        " j -> j != _P.provider_idx AND r[j] IS NOT NULL), j -> named_struct('row_no', i + 1,"
        " 'provider', r[_P.provider_idx], 'column_name', _P.columns[j], 'value_str', r[j]))))",
    )


def row_sql(parsed: str = "parsed") -> str:
    """SQL for the rows of one parsed file that hold at least one cell outside the provider column.

    These are exactly the rows present in the long cell table:
    ``array<struct<row_no, provider>>`` in row order.
    """
    return _let(
        parsed,
        "_P",
        "filter(transform(_P.rows, (r, i) -> named_struct('row_no', i + 1, 'provider', r[_P.provider_idx],"
        " 'has', exists(sequence(0, size(r) - 1), j -> j != _P.provider_idx AND r[j] IS NOT NULL))), s -> s.has)",
    )


def embedded_metadata(first_line: Column) -> Column:
    """Title, academic year and original name from a ``#METADATA:{json}`` line; null for other lines.

    Where the JSON is broken, the academic year is still read from its text.
    """
    payload = F.substring(first_line, len(METADATA_PREFIX) + 1, 1 << 30)
    ok = json_object(payload).isNotNull()
    fields = F.from_json(payload, METADATA_SCHEMA, {"mode": "PERMISSIVE"})
    rescued = F.when(payload.rlike(METADATA_YEAR_PATTERN), F.regexp_extract(payload, METADATA_YEAR_PATTERN, 1))
    return F.when(
        first_line.startswith(METADATA_PREFIX),
        F.struct(
            ok.alias("parsed"),
            F.when(ok, fields["title"]).alias("title"),
            F.when(ok, fields["academic_year"]).otherwise(rescued).alias("academic_year"),
            F.when(ok, fields["original_filename"]).alias("original_filename"),
        ),
    )


def _title_year_exprs() -> list[tuple[str, str]]:
    year = PREAMBLE_YEAR_PATTERN.replace("\\", "\\\\")
    fname = FILE_NAME_YEAR_PATTERN.replace("\\", "\\\\")
    return [
        ("_line1", "coalesce(lines[0], '')"),
        ("_after", "btrim(regexp_replace(substr(_line1, instr(_line1, 'Title:') + 6), '^,+', ''), '\"')"),
        (
            "title",
            "CASE WHEN _meta.title IS NOT NULL THEN _meta.title"
            " WHEN instr(_line1, 'Title:') = 0 THEN 'Unknown title'"
            " WHEN _after RLIKE '^Table \\\\d+ - ' THEN trim(regexp_extract(_after, '^Table \\\\d+ - (.*)$', 1))"
            " ELSE _after END",
        ),
        (
            "_pre_year",
            f"coalesce(_meta.academic_year, regexp_extract(try_element_at(filter(slice(lines, 1, 20), l -> instr(l, 'to') = 0 AND l RLIKE '{year}'), 1),"
            f" '{year}', 1))",
        ),
        (
            "_name_year",
            f"CASE WHEN file_name RLIKE '{fname}' THEN concat(regexp_extract(file_name, '{fname}', 1), '/',"
            f" regexp_extract(file_name, '{fname}', 2)) END",
        ),
        (
            "year_source",
            "CASE WHEN _pre_year IS NOT NULL THEN 'preamble' WHEN _name_year IS NOT NULL THEN 'file_name'"
            " ELSE 'unknown' END",
        ),
        ("academic_year", "coalesce(_pre_year, _name_year, 'Unknown')"),
        (
            "start_year",
            "CASE WHEN academic_year RLIKE '^\\\\d{4}' THEN CAST(substr(academic_year, 1, 4) AS INT) END",
        ),
        (
            "_ref_line",
            "try_element_at(filter(slice(lines, 1, 6), l -> startswith(l, 'Reference ID:')), 1)",
        ),
        (
            "table_code",
            "CASE WHEN instr(_ref_line, ',') > 0 THEN trim(substr(_ref_line, instr(_ref_line, ',') + 1)) END",
        ),
        ("new_filename", "concat(title, ' ', replace(academic_year, '/', '-'), ' ', file_name)"),
    ]


def parse_files(files: DataFrame) -> DataFrame:
    """Clean each file of ``files`` (rows of ``raw_files``) inside its own row.

    Keeps the file columns and adds ``lines``, ``parsed`` (the struct of
    ``parse_sql``), its scalar fields ``n_lines``, ``header_line``, ``rule``,
    ``header``, ``columns``, ``n_rows``, ``provider_idx``, and the preamble
    fields ``title``, ``academic_year``, ``start_year``, ``year_source``,
    ``table_code`` and ``new_filename``.
    """
    df = files.withColumn("lines", body_lines(F.col("body"))).withColumn("parsed", F.expr(parse_sql("lines")))
    df = df.withColumn("_meta", embedded_metadata(F.col("lines")[0]))
    for name, expr in _title_year_exprs():
        df = df.withColumn(name, F.expr(expr))
    keep = [c for c in df.columns if not c.startswith("_") and c != "body"]
    fields = [
        F.col("parsed.n_lines").alias("n_lines"),
        F.col("parsed.header_line").alias("header_line"),
        F.col("parsed.rule").alias("rule"),
        F.col("parsed.header").alias("header"),
        F.col("parsed.columns").alias("columns"),
        F.size("parsed.rows").cast("bigint").alias("n_rows"),
        F.col("parsed.provider_idx").alias("provider_idx"),
    ]
    return df.select(*keep, *fields)


def cells_from_parsed(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode parsed files into the long cell table.

    One row per non-null cell outside the provider column:
    ``file_name, row_no, provider, column_name, value_str, value_num`` plus the
    ``extra`` file-level columns requested.  ``value_num`` is the cell with its
    grouping commas removed, read as a number, or null.
    """
    exploded = parsed.select("file_name", *extra, F.explode(F.expr(cells_sql("parsed"))).alias("_c"))
    return exploded.select(
        "file_name",
        F.col("_c.row_no").cast("int").alias("row_no"),
        F.col("_c.provider").alias("provider"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.value_str").alias("value_str"),
        number_or_null(F.regexp_replace("_c.value_str", ",", "")).alias("value_num"),
        *extra,
    )


NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?$"


def number_or_null(text: Column) -> Column:
    """A decimal number (optional sign, digits, optional fraction) as double, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def row_table(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned data row: ``file_name, row_no, provider`` (+ ``extra``)."""
    exploded = parsed.select("file_name", *extra, F.explode(F.expr(row_sql("parsed"))).alias("_r"))
    return exploded.select(
        "file_name",
        F.col("_r.row_no").cast("int").alias("row_no"),
        F.col("_r.provider").alias("provider"),
        *extra,
    )


def line_table(files: DataFrame) -> DataFrame:
    """One row per line: ``file_name, line_no`` (1-based) and ``line``."""
    return files.select(
        "file_name", F.posexplode(body_lines(F.col("body"))).alias("_pos", "line")
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
