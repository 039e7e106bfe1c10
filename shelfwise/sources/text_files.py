"""Readers for the scanner tables as delivered in text form: CSV exports and saved index responses.

Raw scanner exports are CSV files in Windows-1252, with headers in varying case and order, the odd
over-long or short line and numbers that do not parse. :func:`read_csv_table` reads such files from
a folder, :func:`exported_rows` from a table that holds their bytes. Both follow the same rules:

* bytes are decoded as ISO-8859-1, which never fails, and the bytes 0x80-0x9F, where Windows-1252
  differs, are then translated to the Windows-1252 characters;
* a record is a line; a field in double quotes may hold commas and doubled quotes; blank lines are
  skipped;
* each file's own header says what its columns are, whatever their case; a column that a file
  lacks is null there;
* a line with more fields than the header is skipped, even if the extra field is empty, and one
  with fewer is padded with nulls; empty fields are null;
* in numeric columns, text that is no finite number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import CPI_RESPONSES

# A comma and the field after it: quoted, with quotes inside doubled, or plain. Possessive, so that long fields need no stack.
QUOTED = r'"((?:[^"]++|"")*+)"'
FIELD = rf",({QUOTED}[^,]*+|[^,]*+)"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _windows_1252_translation() -> tuple[str, str]:
    """Characters that ISO-8859-1 decodes from 0x80-0x9F, and the Windows-1252 ones for the same bytes."""
    latin, windows = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue  # five bytes are undefined in Windows-1252 and stay as decoded
        latin.append(chr(b))
        windows.append(ch)
    return "".join(latin), "".join(windows)


LATIN_1_RANGE, WINDOWS_1252_RANGE = _windows_1252_translation()


def windows_1252_text(c: Column) -> Column:
    """Re-read ISO-8859-1-decoded text as Windows-1252 (curly quotes, dashes, euro sign ...)."""
    return F.translate(c, LATIN_1_RANGE, WINDOWS_1252_RANGE)


def csv_fields(line: Column) -> Column:
    """The fields of a line without their quotes; empty ones are null."""
    def plain(field: Column) -> Column:
        bare = F.when(field.startswith('"') & field.rlike(f"^{QUOTED}"),
                      F.replace(F.regexp_replace(field, f"^{QUOTED}", "$1"), F.lit('""'), F.lit('"'))).otherwise(field)
        return F.nullif(bare, F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def header_fields(line: Column) -> Column:
    """Column names of a header line, stripped and in lower case."""
    return F.transform(csv_fields(line), lambda name: F.lower(F.trim(name)))


def parsed(text: Column, data_type: T.DataType, date_format: str | None = None) -> Column:
    """``text`` as a date, number or other value, null where it is none; whole numbers as decimals for now."""
    bare = F.trim(text)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType) and date_format:
        return F.try_to_date(bare, date_format)
    if not isinstance(data_type, T.NumericType):
        return bare.try_cast(data_type)
    return F.when(bare.rlike(NUMBER), bare).try_cast("decimal(38,10)" if isinstance(data_type, T.IntegralType) else data_type)


def fitted(value: Column, data_type: T.DataType) -> Column:
    """A parsed value in its final type: exports write whole numbers as 12.0 too, but a fraction does not fit them."""
    if isinstance(data_type, T.IntegralType):
        return F.when(value == F.floor(value), value.try_cast(data_type))
    return F.when(F.abs(value) < float("inf"), value) if isinstance(data_type, (T.DoubleType, T.FloatType)) else value


def once(**columns: Column) -> Column:
    """Columns that are computed once per row, however often later steps use them (plain ones are repeated in each use)."""
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def shaped_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = (), date_format: str | None = None) -> DataFrame:
    """``lines`` (``header`` names and ``line`` text) as columns of ``schema``, after the columns ``keep``."""
    rows = lines.select(*keep, "header", once(fields=csv_fields(F.col("line")))).where(F.size("fields") <= F.size("header"))
    place = lambda name: F.nullif(F.array_position("header", name.strip().lower()), F.lit(0)).cast("int") - 1
    rows = rows.select(*keep, once(**{f.name: F.get("fields", place(f.name)) for f in schema.fields}))
    rows = rows.select(*keep, once(**{f.name: parsed(F.col(f.name), f.dataType, date_format) for f in schema.fields}))
    return rows.select(*keep, *[fitted(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def exported_rows(exports: DataFrame, source: str, schema: T.StructType) -> DataFrame:
    """The rows of all files of a ``source`` among ``exports`` (``file_id, source, content``), in the columns of ``schema``.

    ``file_id`` and ``line`` say where a row stood; both also work on a stream of exports.
    """
    text = windows_1252_text(F.decode("content", "ISO-8859-1"))
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.trim(line) != "")
    files = exports.where(F.col("source") == source).select("file_id", once(header=header_fields(F.get(lines, F.lit(0))), lines=lines))
    lines = files.select("file_id", "header", F.posexplode("lines").alias("line_number", "line"))
    return shaped_lines(lines.where("line_number > 0"), schema, ("file_id", "line_number"))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1",
                   windows_1252: bool = True, date_format: str | None = None) -> DataFrame:
    """Read headed CSV files into ``schema``, tolerating encoding, width and value faults.

    ``encoding`` is the byte decoding; with ``windows_1252`` the text is then corrected from
    ISO-8859-1 to Windows-1252. Large files are split and read in parallel. A header line that
    comes again further down its file is skipped.
    """
    # The text source hands on the bytes of each line as they are.
    text = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), (windows_1252_text(text) if windows_1252 else text).alias("line"))
    lines = lines.where(F.trim("line") != "")
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("line", "place").alias("first"))
    headed = lines.join(first, "file").where("line != first").withColumn("header", header_fields(F.col("first")))
    return shaped_lines(headed, schema, date_format=date_format)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed UTF-8 CSV files into a new folder ``path``.

    Text is written as it is: quotes inside are doubled, and the CSV writer's default trimming of
    leading and trailing spaces is turned off. An empty text and a null both become an empty field,
    which reads back as null.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_index_responses(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Saved price-index responses stored as JSON, read with the explicit response schema.

    By default one response per line (JSON Lines, split across tasks); with
    ``multi_line`` each file holds one pretty-printed response or an array of them.
    """
    return spark.read.schema(CPI_RESPONSES).option("multiLine", multi_line).json(path)
