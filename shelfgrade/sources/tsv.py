"""Read and write the catalog as TSV with a header row. Quotes inside quoted fields are escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from shelfgrade.functions.arrays import first_element, last_element, evaluate_once
from shelfgrade.functions.paths import parse_digits
from shelfgrade.sources.schemas import RAW_CATALOG_SCHEMA, RAW_CATALOG_COLUMNS

# Null sentinel used by older crawls.
LEGACY_NULL = "None"
NULL_VALUE_SETTING = "spark.shelfgrade.catalogNullValue"

_CSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Records may span lines, so files are not splittable across tasks. This limits each file to a few hundred MB.
_RECORDS_PER_FILE = 1_000_000

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?)?+[^\t\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+"


def write_catalog_tsv(catalog: DataFrame, path: str, null_value: str = "") -> None:
    """Overwrite ``path`` with the catalog. By default, nulls and empty strings are both written as empty fields."""
    writer = catalog.select(*RAW_CATALOG_COLUMNS).write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.csv(
        path, mode="overwrite", emptyValue="", nullValue=null_value, **_CSV_OPTIONS
    )


def read_catalog_tsv(
    spark: SparkSession, path: str, null_value: str | None = None
) -> DataFrame:
    """Read a published catalog from a file or directory, failing if a header does not match the schema.

    Empty fields and ``null_value`` (e.g. `LEGACY_NULL`) are read as null. ``null_value`` defaults to
    the session config `NULL_VALUE_SETTING`.
    """
    null_value = (
        spark.conf.get(NULL_VALUE_SETTING, "") if null_value is None else null_value
    )
    catalog = spark.read.csv(
        path,
        RAW_CATALOG_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_value,
        **_CSV_OPTIONS,
    )
    return catalog.replace("", None) if null_value else catalog


def parse_catalog_batches(batches: DataFrame) -> DataFrame:
    """Parse the ``content`` of catalog files, each with its own header, into typed records.

    Spark's CSV reader applies one column order to all files and does not number records, so the
    files are parsed with column expressions. Each record produces a row with the other columns of
    ``batches``, ``record_no``, the catalog columns, its raw text in ``record`` and, if it is
    invalid, a ``reason``. An invalid header is reported as record 0.
    """
    metadata_columns = [name for name in batches.columns if name != "content"]
    header = transform(_split_fields(first_element("records")), _unquote)
    column_positions = [
        array_position("header", name).cast("int").alias(name)
        for name in RAW_CATALOG_COLUMNS
    ]
    records = (
        batches.withColumn(
            "records",
            evaluate_once(regexp_extract_all("content", lit(_RECORD_PATTERN), 0)),
        )
        .withColumn("header", evaluate_once(header))
        .withColumn(
            "layout",
            evaluate_once(struct(size("header").alias("width"), *column_positions)),
        )
        .select(
            *metadata_columns,
            "layout",
            posexplode("records").alias("record_no", "record"),
        )
        # Repartition before parsing fields to avoid skew, since one file may hold most of the records.
        .repartition("batch_path", "record_no")
        .withColumn("fields", evaluate_once(_split_fields(col("record"))))
    )
    parsed_columns = {name: _parse_field(name) for name in RAW_CATALOG_COLUMNS}
    parsed_columns["id"] = parse_digits(parsed_columns["id"])
    has_bad_header = (col("layout.id") == 0) | (col("layout._url") == 0)
    reason = (
        when(has_bad_header, "bad_header")
        .when(last_element("fields").rlike(rf"\A{_QUOTED_PATTERN}\z"), "open_quote")
        .when(size("fields") != col("layout.width"), "field_count")
        .when(isnull("id"), "bad_id")
        .when(isnull("_url"), "no_location")
    )
    return (
        records.filter((col("record_no") > 0) | has_bad_header)
        .withColumns({**parsed_columns, "record_no": col("record_no").cast("long")})
        .select(
            *metadata_columns,
            "record_no",
            *RAW_CATALOG_COLUMNS,
            "record",
            reason.alias("reason"),
        )
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `parse_catalog_batches`."""
    return parsed.filter(isnull("reason")).drop("record", "reason")


def invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of `parse_catalog_batches`."""
    return parsed.filter(isnotnull("reason")).select(
        "batch_path", "record_no", "record", "reason"
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(lit("\t"), record), lit(rf"\t({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A{_QUOTED_PATTERN}"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_field(name: str) -> Column:
    field = get("fields", col("layout")[name] - 1)
    return when(~field.isin("", '""', LEGACY_NULL, f'"{LEGACY_NULL}"'), _unquote(field))
