"""File sources and sinks: typed CSV import, nested JSON documents, appends."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CORRUPT_COLUMN = "_corrupt_record"

# Nested territory document: one salesperson element per rep of the territory.
TERRITORY_DOCUMENT = StructType(
    [
        StructField("TerritoryID", IntegerType(), True),
        StructField("Name", StringType(), True),
        StructField(
            "Sales",
            ArrayType(
                StructType(
                    [
                        StructField("SalesPersonID", LongType(), True),
                        StructField("LastName", StringType(), True),
                        StructField("TotalSales", LongType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)


# The reader would take quoted empty text for NULL, so it gets this value first.
QUOTED_EMPTY = "\0"
# Quotes inside a value are doubled.  An empty field is NULL and a quoted empty one is
# empty text; blanks and line ends inside values are kept as they are.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def bulk_import_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, sep: str = ","
) -> DataFrame:
    """Read delimited text files under a declared schema.

    Quoted values may hold separators, quotes and line breaks.  Records that do not fit the schema are kept, with their raw text in
    ``_corrupt_record`` and NULL fields, so a validated load can quarantine
    them instead of losing them.  A file is read by one task, because only its
    start tells which line breaks are inside quotes; large imports should come
    as many files.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    rows = (
        spark.read.schema(with_corrupt)
        .options(**CSV_OPTIONS | {"header": header, "sep": sep, "emptyValue": QUOTED_EMPTY, "multiLine": True})
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({name: F.when(F.col(name) == QUOTED_EMPTY, "").otherwise(F.col(name)) for name in text})


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write delimited text files that ``bulk_import_csv`` reads back value for value."""
    df.write.options(**CSV_OPTIONS | {"sep": sep, "emptyValue": '""'}).csv(path)


def typed_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``df`` under ``schema``: columns by name, cast to the declared
    types (values that do not fit become NULL), missing columns NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(
    spark: SparkSession, path: str, rows: Iterable[Sequence], schema: StructType,
) -> None:
    """Append literal rows (in ``schema`` column order) to the table at ``path``."""
    spark.createDataFrame(list(rows), schema).write.mode("append").parquet(path)


def append_select(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append a query result to the table at ``path``, columns matched by name."""
    df.select(*columns).write.mode("append").parquet(path)


def write_json_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per row (JSON lines) to folder ``path``."""
    docs.write.mode("errorifexists").json(path)


def read_json_documents(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read nested JSON documents under a declared schema.

    ``multi_line`` reads pretty-printed files holding a JSON array of
    documents; otherwise each line is one document.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)
