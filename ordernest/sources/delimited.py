"""Delimited text sources.

The delivered files are ``;``-delimited with one header line; fields bind to
the declared columns by position, text may be wrapped in double quotes (a ``;``
inside quotes is data) and an empty field is NULL. Reading is a distributed
scan: each file split is parsed by its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.functions.dates import parse_date

# A control character that never occurs in the files, used as the "delimiter"
# when a file is read as whole lines.
_NO_DELIMITER = "\x01"


def scan_text(spark: SparkSession, path: str, skip_header: bool = True) -> DataFrame:
    """Lines of a text file as one string column ``line``, without the header.

    The text source cannot skip a header, so the CSV source reads each line as
    a single unquoted field instead.
    """
    return spark.read.csv(path, schema="line string", sep=_NO_DELIMITER, quote="", header=skip_header)


def split_fields(line: Column | str, columns: list[str], sep: str = ";") -> list[Column]:
    """Fields of a line column by position (no quote handling; missing fields
    are NULL, empty fields stay empty strings, extra fields are dropped)."""
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, sep, -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(columns)]


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ";",
    header: bool = True,
    quote: str = '"',
    mode: str = "FAILFAST",
    line_breaks: bool = False,
) -> DataFrame:
    """Read delimited files under ``schema``, binding fields by position.

    ``quote='"'`` honours quoting; ``quote=""`` splits on every separator.
    ``mode="FAILFAST"`` fails the job on a malformed line or an unreadable number;
    with column pruning only the columns that are read are checked. An empty field is
    NULL. So is a quoted empty number or key, while a quoted empty text stays empty.
    ``line_breaks=True`` allows line breaks inside quotes; each file is then read by
    one task, since it cannot be split.
    """
    fields = (
        spark.read.options(**_field_options(sep, quote))
        .option("header", str(header).lower())
        .option("mode", mode)
        .option("multiLine", str(line_breaks).lower())
        .schema(_as_text(schema))
        .csv(path)
    )
    if mode != "FAILFAST":
        return fields.select(*[typed_field(F.col(f.name), f.dataType).alias(f.name) for f in schema])

    def checked(f: T.StructField) -> Column:
        text, value = F.col(f.name), typed_field(F.col(f.name), f.dataType)
        if isinstance(f.dataType, T.StringType):
            return value
        message = F.concat(F.lit(f"column {f.name} has a value that is no {f.dataType.simpleString()}: "), text)
        return F.when(unreadable(text, f.dataType), F.raise_error(message)).otherwise(value)

    return fields.select(*[checked(f).alias(f.name) for f in schema])


def _field_options(sep: str, quote: str) -> dict[str, str]:
    # the null value stands for an unquoted empty field
    return {"sep": sep, "quote": quote, "escape": quote or "\\", "nullValue": _NO_DELIMITER, "emptyValue": ""}


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """A field's text as its column's type: NULL if it is empty or cannot be read.
    Dates are ``year-month-day`` text, leading zeros optional."""
    if isinstance(dtype, T.StringType):
        return text
    return parse_date(text) if isinstance(dtype, T.DateType) else text.try_cast(dtype)


def unreadable(text: Column, dtype: T.DataType) -> Column:
    """Whether a field holds something that cannot be read as its column's type."""
    return F.coalesce(text != "", F.lit(False)) & typed_field(text, dtype).isNull()


def split_rejected(lines: DataFrame, schema: T.StructType, sep: str = ";", quote: str = '"') -> DataFrame:
    """Every row of ``lines`` (``line``) as the typed columns of ``schema``, with
    ``first_field``, the text of its first field, and ``rejected``.

    A line is rejected if it has more or fewer fields than ``schema``, or a field that is
    neither empty nor readable as its type; its typed columns are NULL. Each row keeps its
    whole ``line``. Columns of ``schema`` must have other names than these three.
    """
    broken = "__ordernest_broken"
    text = T.StructType([*_as_text(schema).fields, T.StructField(broken, T.StringType())])
    options = _field_options(sep, quote) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": broken}
    fields = lines.select("line", F.from_csv("line", text.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "),
                                             options).alias("fields"))
    found = {f.name: F.col("fields").getField(f.name) for f in schema}
    rejected = F.col("fields").isNull() | F.col("fields").getField(broken).isNotNull() | ((F.col("line") == "") & F.lit(len(schema) > 1))
    for f in schema:
        if not isinstance(f.dataType, T.StringType):
            rejected = rejected | unreadable(found[f.name], f.dataType)
    marked = fields.withColumn("rejected", F.coalesce(rejected, F.lit(True)))
    return marked.select(
        *[F.when(~F.col("rejected"), typed_field(found[f.name], f.dataType)).alias(f.name) for f in schema],
        found[schema[0].name].alias("first_field"), "line", "rejected")


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` as ``;``-delimited text with a header, quoting text fields
    where needed, keeping surrounding white space and leaving NULL fields
    empty (the delivered file format). ``path`` must not exist yet."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", "true")
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
