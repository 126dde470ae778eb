"""Brazilian-format CSV: a header row, ``;`` delimiter, decimal comma and no thousands separators."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from claimbook import filesystem
from claimbook.functions.text import replace_literal
from claimbook.operators.columns import column_named
from claimbook.operators.partitions import index_in_partition
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.delimited import UTF_8

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 29
_CHARS_REQUIRING_QUOTES = ';"\r\n'
_HEADER_FILE = "_header.json"


def write_locale_csv(df: DataFrame, path: str, encoding: str = UTF_8) -> str:
    """Replace the export at ``path`` and return the output folder.

    Each file includes the header, and reading the files in name order preserves the row order of ``df``.
    Nulls and empty strings are both written as empty fields.
    """
    fractional_fields = [
        field for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    formatted_df = df.withColumns(
        {field.name: _format_decimal_comma(field) for field in fractional_fields}
    )
    with VersionedFolder(df.sparkSession, path).publishing() as folder:
        formatted_df.write.options(
            **_CSV_OPTIONS,
            encoding=encoding,
            emptyValue="",
            maxRecordsPerFile=RECORDS_PER_FILE,
        ).csv(folder)
        filesystem.write_json(df.sparkSession, f"{folder}/{_HEADER_FILE}", df.columns)
    return folder


def csv_field(text: Column) -> Column:
    """Format a string column as a CSV field, quoting it if needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), replace_literal(text, '"', '""'), F.lit('"'))
    return F.coalesce(
        F.when(reduce(or_, map(text.contains, _CHARS_REQUIRING_QUOTES)), quoted),
        text,
        F.lit(""),
    )


def write_locale_records(
    records: DataFrame, header: Sequence[str], path: str
) -> tuple[str, int]:
    """Write one column of serialized records as UTF-8, like :func:`write_locale_csv`. Return the folder and record count.

    Spark's CSV writer needs a column in the query plan for each field; this writer supports any number of fields.
    """
    spark = records.sparkSession
    observation = Observation()
    escaped_names = (
        (
            name
            if set(name).isdisjoint(_CHARS_REQUIRING_QUOTES)
            else '"' + name.replace('"', '""') + '"'
        )
        for name in header
    )
    header_line = F.lit(";".join(escaped_names))
    is_first_in_file = index_in_partition() % RECORDS_PER_FILE == 0
    lines = records.toDF("record").select(
        F.concat_ws("\n", F.when(is_first_in_file, header_line), "record").alias("line")
    )
    with VersionedFolder(spark, path).publishing() as folder:
        lines.observe(observation, F.count("*").alias("n")).write.option(
            "maxRecordsPerFile", RECORDS_PER_FILE
        ).text(folder)
        if not observation.get["n"]:
            spark.range(0, 1, numPartitions=1).select(
                header_line.alias("line")
            ).write.mode("append").text(folder)
        for name in filesystem.list_names(spark, folder):
            if name.endswith(".txt") and filesystem.size(spark, f"{folder}/{name}"):
                filesystem.rename(
                    spark,
                    f"{folder}/{name}",
                    f"{folder}/{name.removesuffix('.txt')}.csv",
                )
        filesystem.write_json(spark, f"{folder}/{_HEADER_FILE}", header)
    return folder, observation.get["n"]


def read_locale_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read the latest :func:`write_locale_csv` export at ``path``. Without a schema, all columns are strings."""
    folder = VersionedFolder(spark, path).require()
    if schema is None:
        schema = _string_schema(filesystem.read_json(spark, f"{folder}/{_HEADER_FILE}"))
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(
        **_CSV_OPTIONS,
        encoding=encoding,
        multiLine=True,
        maxColumns=len(target_schema) + 1,
    )
    raw_df = reader.schema(_string_schema(target_schema.names)).csv(folder)
    return raw_df.withColumns(
        {
            field.name: _parse_field(field)
            for field in target_schema
            if field.dataType != StringType()
        }
    )


def _string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _format_decimal_comma(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, DecimalType):
        return replace_literal(value.cast("string"), ".", ",")
    return replace_literal(
        F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT)), ".", ","
    )


def _parse_field(field: StructField) -> Column:
    text = column_named(field.name)
    if isinstance(field.dataType, FractionalType):
        text = replace_literal(text, ",", ".")
    return text.cast(field.dataType)
