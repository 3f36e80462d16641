"""File sources and sinks, and the SQL function surface."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyhub import jobs
from tallyhub.plans import sales
from tallyhub.sources import files
from tallyhub.sources.tables import read_table


def test_csv_import_keeps_bad_rows_with_their_text(spark, scratch):
    path = f"{scratch}/runways.csv"
    with open(path, "w") as fh:
        # Made-up file; the "x" row is deliberately malformed.
        fh.write("runway_no,capacity\n1,40\nx,35\n3,55\n")
    schema = StructType([StructField("runway_no", IntegerType()), StructField("capacity", StringType())])
    rows = files.bulk_import_csv(spark, path, schema).collect()
    assert [(r.runway_no, r[files.CORRUPT_COLUMN]) for r in rows] == [(1, None), (None, "x,35"), (3, None)]


def test_typed_table_and_appends(spark, scratch):
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    raw = spark.createDataFrame([("1", "x"), ("no", "y")], "a string, c string")
    typed = files.typed_table(raw, schema).collect()
    assert [tuple(r) for r in typed] == [(1, None), (None, None)]
    files.append_rows(spark, f"{scratch}/t", [(1, "x")], schema)
    files.append_select(spark.createDataFrame([("y", 2)], "b string, a int"), f"{scratch}/t", ["a", "b"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()) == [(1, "x"), (2, "y")]


def test_pretty_printed_document_array(spark, scratch):
    docs = [{"TerritoryID": 1, "Name": "A", "Sales": [{"SalesPersonID": 274, "LastName": "L", "TotalSales": 5}]},
            {"TerritoryID": 2, "Name": "B", "Sales": []}]
    path = f"{scratch}/docs.json"
    with open(path, "w") as fh:
        json.dump(docs, fh, indent=2)
    df = files.read_json_documents(spark, path, files.TERRITORY_DOCUMENT, multi_line=True)
    flat = sorted(tuple(r) for r in sales.territory_sales_flatten(df).collect())
    assert flat == [(1, "A", 274, "L", 5), (2, "B", None, None, None)]


def test_written_documents_regroup_to_the_same_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = jobs.territory_sales_documents(spark, folder)
    flat = sales.territory_sales_flatten(docs)
    rebuilt = flat.groupBy("territory_id", "name").agg(
        F.sort_array(F.collect_list(F.struct("salesperson_id", "last_name", "total_sales"))).alias("s")
    )
    a = {(r.territory_id, r.name): [tuple(x) for x in r.s] for r in rebuilt.collect()}
    b = {(r.TerritoryID, r.Name): [tuple(x) for x in r.Sales] for r in docs.collect()}
    assert a == b
