"""CSV exports held in a table: parsing against Python's csv module, current records and the refreshed panel."""

from __future__ import annotations

import csv
import math
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import clean, enrich
from shelfwise.plans import exports
from shelfwise.sources.tables import CSV_EXPORTS, MOVEMENT, PRODUCTS, read_table
from shelfwise.sources.text_files import exported_rows, read_csv_table, write_csv_table
from shelfwise.streaming.current_movement import current_table, start_current_movement, update_current
from shelfwise.streaming.panel_refresh import SideTables, StoredPanel


def value(text, kind: str):
    if kind == "string" or text is None:
        return text
    text = text.strip(" ")
    number = float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else math.inf
    if not math.isfinite(number):
        return None
    return number if kind == "double" else int(number) if number.is_integer() else None


def rows_by_csv_module(files, source: str, schema) -> list[tuple]:
    """``file_id, line_number`` and the values of each line, read one by one."""
    out = []
    for file in files:
        if file["source"] != source:
            continue
        lines = [line for line in re.split("\r?\n", bytes(file["content"]).decode("cp1252")) if line.strip()]
        header = [name.strip().lower() for name in next(csv.reader(lines[:1]))]
        for number, line in enumerate(lines[1:], 1):
            fields = next(csv.reader([line]))
            if len(fields) <= len(header):
                named = {name: text or None for name, text in zip(header, fields)}
                out.append((file["file_id"], number, *[value(named.get(f.name), f.dataType.typeName()) for f in schema]))
    return out


@pytest.fixture(scope="module")
def delivered(spark, sf0001):
    return read_table(spark, sf0001, "csv_exports")


@pytest.mark.parametrize("source, schema", [("movement", MOVEMENT), ("products", PRODUCTS)])
def test_rows_match_csv_module(delivered, source, schema):
    got = Counter(tuple(row) for row in exported_rows(delivered, source, schema).collect())
    assert got == Counter(rows_by_csv_module(delivered.collect(), source, schema))


def test_odd_lines(spark):
    # Made-up product lines: doubled quotes, commas in quotes, other column order, numbers that are none.
    files = [(1, "products", "a.csv", b'UPC,Descrip,Size,Com_Code,Case_Pack\r\n1,"the ""BIG"" cola, new",12 OZ,3,4\r\n\r\n2,12" SODA,,inf,1d\r\n'
                                      b"3,x,y,1,2,\r\n4\r\n 5.0 ,\x93cola\x94,,1.5,1e1"),
             (2, "products", "b.csv", b"descrip , upc\ncola,9\n"), (3, "products", "c.csv", b""), (4, "other", "d.csv", b"upc\n7\n"), (5, "products", "e.csv", None)]
    rows = exported_rows(spark.createDataFrame(files, CSV_EXPORTS), "products", PRODUCTS).drop("file_id", "line_number").collect()
    assert Counter(map(tuple, rows)) == Counter([
        (1, 3, 'the "BIG" cola, new', "12 OZ", 4), (2, None, '12" SODA', None, None), (4, None, None, None, None),
        (5, None, "“cola”", None, 10), (9, None, "cola", None, None)])


def test_files_keep_their_own_headers_and_quotes(spark, scratch):
    folder = tempfile.mkdtemp(prefix="headers-", dir=scratch)
    for name, text in (("a", 'upc,descrip\n1,"a ""b"", c"\n2,x,\n'), ("b", "DESCRIP,UPC\ncola,9\n")):
        with open(f"{folder}/{name}.csv", "w") as out:
            out.write(text)
    rows = read_csv_table(spark, folder, PRODUCTS)
    assert {(r.upc, r.descrip) for r in rows.collect()} == {(1, 'a "b", c'), (9, "cola")}
    write_csv_table(rows.select("upc", "descrip"), f"{folder}/written")
    lines = [r.value for r in spark.read.text(f"{folder}/written").collect()]
    assert {tuple(fields) for fields in csv.reader(lines)} == {("upc", "descrip"), ("1", 'a "b", c'), ("9", "cola")}
    assert read_csv_table(spark, f"{folder}/written", PRODUCTS).exceptAll(rows).isEmpty()


def test_ingested_panel_is_the_cleaned_panel_of_the_rows(spark, sf0001, delivered):
    files = delivered.collect()
    movement, products = (spark.createDataFrame([row[2:] for row in rows_by_csv_module(files, source, schema)], schema)
                          for source, schema in (("movement", MOVEMENT), ("products", PRODUCTS)))
    expected, got = clean.clean_panel(movement, products), exports.ingest_movement_csv(spark, sf0001)
    assert got.count() > 0 and got.columns == expected.columns
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def latest_by_hand(files) -> dict:
    latest, counts = {}, Counter()
    for row in sorted(rows_by_csv_module(files, "movement", MOVEMENT)):
        file_id, _, store, upc, week, *rest = row
        if None not in (store, upc, week):
            latest[store, upc, week] = (*rest, file_id)
            counts[store, upc, week] += 1
    return {key: (*record, counts[key]) for key, record in latest.items()}


def test_current_records_in_any_order_and_after_a_stop(spark, scratch, delivered):
    newest = delivered.where("source = 'movement'").orderBy(F.desc("file_id")).limit(9).collect()
    root = tempfile.mkdtemp(prefix="current-", dir=scratch)
    # Later files arrive first, and the stream is stopped in between.
    for files in (newest[:4], newest[4:]):
        spark.createDataFrame(files, CSV_EXPORTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        start_current_movement(spark.readStream.schema(CSV_EXPORTS).parquet(f"{root}/in"), f"{root}/out").awaitTermination()
    current = current_table(spark, f"{root}/out")
    update_current(current, spark.createDataFrame(newest, CSV_EXPORTS), 1)  # a batch that was applied before
    got = {tuple(r[:3]): tuple(r[3:]) for r in current.read().drop("line_number").collect()}
    assert got == latest_by_hand(newest)


def test_refreshed_panel_equals_a_full_rebuild(spark, sf0001, scratch, delivered):
    sides = SideTables(*(read_table(spark, sf0001, name) for name in ("calendar", "cpi_responses", "weather_daily")))
    files = delivered.where("source = 'products'").collect() + delivered.where("source = 'movement'").orderBy("file_id").limit(14).collect()
    panel = StoredPanel(spark, tempfile.mkdtemp(prefix="panel-", dir=scratch), sides)
    # Product lines come last, a week of movement comes late, and a batch is repeated.
    batches = [[f for f in files if f["source"] == "movement" and f["file_id"] % 2], [f for f in files if f["source"] == "products"],
               [f for f in files if f["source"] == "movement" and f["file_id"] % 2 == 0]]
    for number, batch in ((0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2])):
        panel.update(spark.createDataFrame(batch, CSV_EXPORTS), number)
    movement = spark.createDataFrame([(*key, *record[:-2]) for key, record in latest_by_hand(files).items()], MOVEMENT)
    products = spark.createDataFrame([row[2:] for row in rows_by_csv_module(files, "products", PRODUCTS)], PRODUCTS)
    expected = enrich.enriched_panel(enrich.join_calendar(clean.clean_panel(movement, products), sides.calendar),
                                     sides.index_responses, sides.daily_weather)
    got = panel.read()
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
    before = panel.panel._entries().count()
    panel.update(spark.createDataFrame(files[-1:], CSV_EXPORTS), 3)
    assert panel.panel._entries().count() == before + 1  # nothing changed: only the batch is noted
