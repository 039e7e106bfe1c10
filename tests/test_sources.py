"""Text-file sources: exact round trips of the test tables, and faulty CSV rows built in the test."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import enrich
from shelfwise.sources import tables, text_files


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def empty_text_as_null(df):
    """CSV writes an empty and a null text alike, and reads both back as null."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def test_csv_round_trip_of_tables(spark, sf0001, scratch):
    out = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    for name in ("movement", "products", "calendar"):
        original = tables.read_table(spark, sf0001, name)
        path = f"{out}/{name}"
        text_files.write_csv_table(original, path)
        back = text_files.read_csv_table(spark, path, tables.SCHEMAS[name], encoding="UTF-8",
                                         windows_1252=False, date_format="yyyy-MM-dd")
        assert back.schema == tables.SCHEMAS[name]
        assert rows_of(back) == rows_of(empty_text_as_null(original)), name


def test_faulty_csv_rows(spark, scratch):
    # Made-up rows in the shape of a raw export: odd header case and padding, a Windows-1252
    # right quote (byte 0x92) and e-acute (0xE9), an over-long row, a short row and a bad number.
    lines = [
        " STORE ,Upc,WEEK,move,qty,price,sale,profit,ok,descrip",
        "5,1001,7,12,1,2.5,B,25.0,1,Caf\xe9 Cola",
        "5,1002,7,3,2,4.0,,30.5,1,Joe\x92s Pop",
        "5,1003,7,3,2,4.0,S,30.5,1,extra,fields",
        "6,1004,8",
        "6,12a,9,4,1,1.0,C,-5,0,x",
    ]
    folder = Path(tempfile.mkdtemp(prefix="faulty-", dir=scratch))
    (folder / "part.csv").write_bytes("\n".join(lines).encode("latin-1") + b"\n")
    schema = T.StructType(tables.MOVEMENT.fields + [T.StructField("descrip", T.StringType())])
    rows = text_files.read_csv_table(spark, str(folder), schema).orderBy("week", "upc").collect()
    assert len(rows) == 4  # the over-long row is skipped
    assert [r.descrip for r in rows[:2]] == ["Café Cola", "Joe’s Pop"]
    assert rows[0].price == 2.5 and rows[0].sale == "B" and rows[1].sale is None
    short = rows[2]
    assert (short.store, short.upc, short.week, short.move, short.descrip) == (6, 1004, 8, None, None)
    bad = rows[3]
    assert bad.upc is None and bad.profit == -5.0 and bad.ok == 0


def test_missing_column_is_null(spark, scratch):
    folder = Path(tempfile.mkdtemp(prefix="narrow-", dir=scratch))
    (folder / "part.csv").write_text("upc,descrip\n1,COLA\n")
    df = text_files.read_csv_table(spark, str(folder), tables.PRODUCTS)
    r = df.first()
    assert (r.upc, r.descrip, r.com_code, r.size) == (1, "COLA", None, None)


def test_index_responses_json_round_trip(spark, sf0001, scratch):
    original = tables.read_table(spark, sf0001, "cpi_responses")
    path = f"{tempfile.mkdtemp(prefix='json-', dir=scratch)}/responses"
    original.write.json(path)
    back = text_files.read_index_responses(spark, path)
    assert rows_of(enrich.flatten_index(back)) == rows_of(enrich.flatten_index(original))
    assert back.count() == original.count()


def test_whole_numbers_written_as_decimals(spark):
    df = spark.createDataFrame([("12.0",), (" 7 ",), ("1.5",), ("NaN",), ("x",), (None,)], "v string")
    whole, real = (text_files.fitted(text_files.parsed(F.col("v"), t()), t()) for t in (T.LongType, T.DoubleType))
    assert [r[0] for r in df.select(whole).collect()] == [12, 7, None, None, None, None]
    assert [r[0] for r in df.select(real).collect()] == [12.0, 7.0, 1.5, None, None, None]
