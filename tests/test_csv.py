"""CSV source and sink: the Latin-1 dialect, missing values and exact round trips."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.operators.catalog import drop_blank_rows, normalize_values
from relevo.sources.csv import read_csv, read_predictions, write_csv, write_predictions
from relevo.sources.ingest import ingest_positional
from relevo.sources.tables import ATTRIBUTE_SCHEMA

SAMPLE = 'product_uid,name,value\n1,"12"" café, x",N/A\n,,\n2,"l1\nl2",None\n3,b,\n'


def test_latin1_file_with_quotes_and_line_breaks(spark, tmp_folder):
    path = f"{tmp_folder}/attributes.csv"
    with open(path, "wb") as f:
        f.write(SAMPLE.encode("iso-8859-1"))
    rows = read_csv(spark, path, ATTRIBUTE_SCHEMA).collect()
    assert [r.name for r in rows] == ['12" café, x', None, "l1\nl2", "b"]
    kept = normalize_values(drop_blank_rows(read_csv(spark, path, ATTRIBUTE_SCHEMA))).collect()
    assert [(r.product_uid, r.value) for r in kept] == [(1, "nan"), (2, "nan"), (3, "nan")]


def test_round_trip_keeps_text_exactly(spark, tmp_folder):
    # Made-up texts with the characters a Latin-1 CSV must carry through.
    texts = ['say "hi", then', "tab\there", "no-break\xa0space", "line\nbreak", " lead and trail ",
             "Â mojibake â\x80\x93", "½ in. 90°", None, "comma,only"]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType())])
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    write_csv(df, f"{tmp_folder}/rt", single_file=True)
    back = read_csv(spark, f"{tmp_folder}/rt", schema, na_values=None).orderBy("id").collect()
    assert [r.t for r in back] == texts


def test_predictions_replace_the_last_ones(spark, tmp_folder):
    df = spark.createDataFrame([(1, 2.123456789012345), (2, 1.0)], "id long, prediction double")
    write_predictions(df.withColumn("prediction", F.lit(3.0)), f"{tmp_folder}/p")
    write_predictions(df, f"{tmp_folder}/p")
    assert sorted(map(tuple, read_predictions(spark, f"{tmp_folder}/p").collect())) == [(1, 2.123456789012345), (2, 1.0)]


def test_apply_schema_by_position_and_cast_key(spark):
    from relevo.operators.catalog import cast_key
    from relevo.sources.tables import apply_schema

    raw = spark.createDataFrame([("100001.0", "x", "2"), ("7", None, "bad"), (None, "z", None)], "a string, b string, c string")
    schema = T.StructType([T.StructField("product_uid", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("n", T.IntegerType())])
    typed = apply_schema(raw, schema).collect()
    assert [tuple(r) for r in typed] == [(100001, "x", 2), (7, None, None), (None, "z", None)]
    keys = cast_key(spark.createDataFrame([(100001.0,), (2.5,), (None,)], "product_uid double")).collect()
    assert [r.product_uid for r in keys] == [100001, None, None]


def test_csv_keys_written_as_decimals(spark, tmp_folder):
    with open(f"{tmp_folder}/decimal.csv", "w") as f:
        f.write("product_uid,n\n100001.0,1\n2.5,2\n7,3\n")
    schema = T.StructType([T.StructField("product_uid", T.LongType()), T.StructField("n", T.IntegerType())])
    assert [tuple(r) for r in read_csv(spark, f"{tmp_folder}/decimal.csv", schema).collect()] == [(100001, 1), (None, 2), (7, 3)]


def test_command_line_features_and_ingest(spark, data_dir, tmp_folder):
    from relevo.cli import main

    assert main(["features", "--tables", f"{data_dir}/sf0.001", "--out", f"{tmp_folder}/features"]) == 0
    written = spark.read.parquet(f"{tmp_folder}/features")
    assert written.columns == ["id", "labelled", "title_match", "brand_match", "description_match", "query_length"]
    assert written.count() > 0
    sample = f"{tmp_folder}/attributes.csv"
    with open(sample, "wb") as f:
        f.write(SAMPLE.encode("iso-8859-1"))
    assert main(["ingest", "--source", f"product_attributes={sample}", "--out", f"{tmp_folder}/typed"]) == 0
    rows = spark.read.parquet(f"{tmp_folder}/typed/product_attributes").count()
    assert rows == 3


def test_positional_ingest_keeps_keys_exact(spark, tmp_folder):
    # A made-up export with keys as decimals, a blank line, a key that is no number and a quoted line break.
    lines = ["key,what,text", "9223372036854775807.0,a,1", "100001,b,\"x\ny\"", ",,", "2.5,c,", "abc,NA,", "-7.00,d, z "]
    with open(f"{tmp_folder}/export.csv", "w", encoding="ISO-8859-1") as file:
        file.write("\n".join(lines))
    ingest_positional(spark, f"{tmp_folder}/export.csv", ATTRIBUTE_SCHEMA, f"{tmp_folder}/typed")
    found = {tuple(r) for r in spark.read.parquet(f"{tmp_folder}/typed").collect()}
    assert found == {(2**63 - 1, "a", "1"), (100001, "b", "x\ny"), (None, "c", None), (None, None, None), (-7, "d", " z ")}
