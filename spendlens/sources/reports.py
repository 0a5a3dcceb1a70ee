"""Landed ad-platform reports: reading files and splitting TSV bodies into lines.

A landed report is one TSV file per (kind, cabinet, day), possibly landed more
than once. Its body may carry title lines, a header, data rows and a footer.
Bodies are split with array expressions inside each row, so a report never
leaves the task that read it; lines are exploded only when needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import is_blank, unicode_strip
from spendlens.functions.time import unix_to_local

REPORT_COLUMNS = ("file_path", "kind", "cabinet_id", "report_day", "landed_at", "body")
#: What `with_report_layout` adds.
LAYOUT_COLUMNS = ("lines", "header_pos", "header", "accepted", "state")


def read_landed_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing folder `.../kind=<kind>/cabinet_id=<cabinet>/day=<day>/report.tsv`.

    Each file becomes one row of the report table; `landed_at` is the file's
    modification time as local wall-clock time.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.tsv")
        .text(landing_dir, wholetext=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("mtime"),
        )
    )
    return raw.select(
        "file_path",
        F.regexp_extract("file_path", r"/kind=([^/]+)/", 1).alias("kind"),
        F.regexp_extract("file_path", r"/cabinet_id=([^/]+)/", 1).alias("cabinet_id"),
        F.to_date(F.regexp_extract("file_path", r"/day=([0-9-]+)/", 1)).alias("report_day"),
        unix_to_local(F.unix_seconds("mtime")).alias("landed_at"),
        "body",
    )


def _kept_lines(body: Column) -> Column:
    """Body lines after noise removal: stripped body, split on LF, CRs trimmed."""
    lines = F.split(unicode_strip(body), "\n", -1)
    keep = F.filter(
        lines,
        lambda x: ~is_blank(x) & ~_starts_with_any(x, rules.REPORT_NOISE_PREFIXES),
    )
    return F.transform(keep, lambda x: F.regexp_replace(x, "\r+$", ""))


def _starts_with_any(x: Column, prefixes) -> Column:
    out = None
    for p in prefixes:
        t = x.startswith(p)
        out = t if out is None else (out | t)
    return out


def with_report_layout(reports: DataFrame) -> DataFrame:
    """Add the report's kept lines, header position (0-based) and header fields.

    Also adds `accepted` (data lines whose field count equals the header's) and
    `state`: 'failed' for a zero-length body or lines without any header,
    'empty' when no data line is accepted, else 'ok'. Reports that have all this
    already stay as they are, so a job can lay them out once for all its tables.
    """
    if set(LAYOUT_COLUMNS) <= set(reports.columns):
        return reports
    kept = _kept_lines(F.col("body"))
    df = reports.withColumn("lines", kept)
    header_pos = F.array_min(F.transform("lines", lambda x, i: F.when(F.instr(x, "\t") > 0, i)))
    df = df.withColumn("header_pos", header_pos)
    header = F.when(
        F.col("header_pos").isNotNull(),
        F.split(F.element_at("lines", F.col("header_pos") + 1), "\t", -1),
    )
    df = df.withColumn("header", header)
    # Field count of every data line. Lambdas reference only their own arguments:
    # an outer column inside a lambda would be re-evaluated per element.
    counts = F.transform("lines", lambda x: F.size(F.split(x, "\t", -1)))
    df = df.withColumn("data_counts", F.slice(counts, F.col("header_pos") + 2, F.greatest(F.size(counts), F.lit(1))))
    matching = F.size("data_counts") - F.size(F.array_remove("data_counts", F.size("header")))
    accepted = F.coalesce(matching, F.lit(0))
    failed = (F.length("body") == 0) | ((F.size("lines") > 0) & F.col("header_pos").isNull())
    state = F.when(failed, F.lit("failed")).when(accepted == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return df.withColumn("accepted", accepted).withColumn("state", state).drop("data_counts")


def _holds(condition: Column) -> Column:
    """`condition`, NULL as false, for filters on exploded lines.

    From a plain comparison Catalyst infers that the report's header is not NULL and
    tests that before any join, which splits the body of every report once more,
    also of those that the join drops.
    """
    return F.coalesce(condition, F.lit(False))


def report_lines(reports: DataFrame) -> DataFrame:
    """Every line after the header of every report, with its fields and field counts.

    Columns: the report columns (without body), header, line_no (1-based among
    kept lines), line, parts (tab-split), field_count, expected_count.
    """
    laid = with_report_layout(reports)
    exploded = laid.select(
        *[c for c in REPORT_COLUMNS if c != "body"],
        "header",
        "header_pos",
        # The outer form keeps Catalyst from inferring a non-empty filter that would
        # re-evaluate the whole line split before the explode.
        F.posexplode_outer("lines").alias("pos", "line"),
    ).where(_holds(F.col("pos") > F.col("header_pos")))
    parts = F.split("line", "\t", -1)
    return exploded.select(
        *[c for c in REPORT_COLUMNS if c != "body"],
        "header",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        parts.alias("parts"),
        F.size(parts).cast("int").alias("field_count"),
        F.size("header").cast("int").alias("expected_count"),
    )


def accepted_lines(reports: DataFrame) -> DataFrame:
    """Accepted data lines with `fields`, a map from header name to field text."""
    lines = report_lines(reports).where(_holds(F.col("field_count") == F.col("expected_count")))
    return lines.withColumn("fields", F.map_from_arrays("header", "parts"))


def parse_ad_reports(reports: DataFrame) -> DataFrame:
    """Header-bound data lines of every landed report, all fields kept as text."""
    return accepted_lines(reports).select(
        "file_path", "kind", "cabinet_id", "report_day", "landed_at", "line_no", "fields"
    )


def line_date(fields: Column | str = "fields") -> Column:
    """The line's Date as a yyyy-MM-dd calendar date, NULL when it is not one."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.try_to_date(f["Date"], "yyyy-MM-dd")


def ad_report_rejects(reports: DataFrame) -> DataFrame:
    """Report lines and files that cannot be read, with the reason.

    'field_count' for data lines with the wrong number of fields, 'bad_date' for
    accepted lines whose Date is not a calendar date, 'empty' for zero-length
    bodies and 'no_header' for bodies whose remaining lines have no tab. One
    pass over the bodies: failed files keep one exploded row (the first line,
    or the empty one) that becomes their file-level reject.
    """
    laid = with_report_layout(reports.select(*REPORT_COLUMNS))
    rows = laid.select(
        "file_path",
        (F.length("body") == 0).alias("zero_length"),
        "state",
        "header_pos",
        "header",
        F.posexplode_outer("lines").alias("pos", "line"),
    )
    failed = F.col("state") == "failed"
    file_row = failed & (F.col("pos").isNull() | (F.col("pos") == 0))
    data_row = ~failed & (F.col("pos") > F.col("header_pos"))
    kept = rows.where(file_row | data_row)
    parts = F.split("line", "\t", -1)
    field_count = F.size(parts)
    expected = F.size("header")
    bad_date = line_date(F.map_from_arrays("header", parts)).isNull()
    reason = (
        F.when(failed & F.col("zero_length"), F.lit("empty"))
        .when(failed, F.lit("no_header"))
        .when(field_count != expected, F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
    )
    out = kept.select(
        "file_path",
        reason.alias("reason"),
        F.when(~failed, F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(~failed, F.col("line")).alias("line"),
        F.when(~failed, field_count).cast("int").alias("field_count"),
        F.when(~failed, expected).cast("int").alias("expected_count"),
    )
    return out.where(F.col("reason").isNotNull())
