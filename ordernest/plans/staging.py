"""Stage a drop of delimited source files into typed tables.

Each file is read by position under its table's fixed schema (header line
skipped, quotes honoured, empty fields NULL), its date text is parsed, and one
typed Parquet table is written per file. A line with an unparseable date fails
the job before anything of that table is committed. The report counts the
data lines read (header excluded) and the rows the written table holds.

:func:`stage_readable_lines` stages a drop although some of its lines are malformed,
and sets those aside for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.functions.dates import parse_date_strict
from ordernest.schemas import DATE_COLUMNS, SOURCE_TABLES
from ordernest.sinks import write_table
from ordernest.session import stored
from ordernest.sources.delimited import scan_delimited, scan_text, split_rejected

REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def typed_table(spark: SparkSession, path: str, name: str, sep: str = ";") -> DataFrame:
    """One delimited source file (or folder of part files) as a typed table."""
    raw = scan_delimited(spark, path, SOURCE_TABLES[name], sep=sep, mode="FAILFAST")
    dates = DATE_COLUMNS.get(name, [])
    return raw.withColumns({c: parse_date_strict(c) for c in dates}) if dates else raw


def stage_source_files(spark: SparkSession, input_dir: str, output_dir: str,
                       names: list[str] | None = None, ext: str = "csv") -> DataFrame:
    """Stage ``<input_dir>/<table>.<ext>`` for every source table into
    ``<output_dir>/<table>`` and return the per-table report."""
    report = []
    for name in names or list(SOURCE_TABLES):
        source = f"{input_dir.rstrip('/')}/{name}.{ext}"
        target = f"{output_dir.rstrip('/')}/{name}"
        write_table(typed_table(spark, source, name), path=target)
        rows_read = scan_text(spark, source).count()
        rows_written = spark.read.parquet(target).count()
        report.append((name, rows_read, rows_written))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def stage_readable_lines(spark: SparkSession, input_dir: str, output_dir: str,
                         names: list[str] | None = None, ext: str = "csv") -> DataFrame:
    """Stage the well-formed lines of ``<input_dir>/<table>.<ext>`` into ``<output_dir>/<table>``
    and write all others to ``<output_dir>/rejected_lines``, which is returned: one row per
    malformed line with ``table_name``, ``first_field`` and the whole ``line``.

    A line is malformed if it has more or fewer fields than its table, or a field that is not
    empty and cannot be read as its column's type. Staged and rejected lines add up to the
    lines of the files without their headers.
    """
    rejected = None
    for name in names or list(SOURCE_TABLES):
        dates = DATE_COLUMNS.get(name, [])
        schema = T.StructType([T.StructField(f.name, T.DateType() if f.name in dates else f.dataType) for f in SOURCE_TABLES[name]])
        lines = stored(split_rejected(scan_text(spark, f"{input_dir.rstrip('/')}/{name}.{ext}"), schema), name)
        write_table(lines.where(~F.col("rejected")).select(*schema.names), path=f"{output_dir.rstrip('/')}/{name}")
        bad = lines.where("rejected").select(F.lit(name).alias("table_name"), "first_field", "line")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    target = f"{output_dir.rstrip('/')}/rejected_lines"
    write_table(rejected, path=target)
    return spark.read.schema(rejected.schema).parquet(target)
