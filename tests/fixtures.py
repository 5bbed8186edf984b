"""Small delivered files written by hand for the tests.

Files, prices, customers and orders below are made up for the tests; the supplier and store
names are the defaults of the reports that filter by them.
"""

from __future__ import annotations

import datetime as dt

from tillstar.schemas import FEED_HEADER, LINE_TABLE_SCHEMA, MASTER_HEADER


def line_rows(files: list[tuple[str, dt.datetime, list[str]]], start_id: int = 0) -> list[tuple]:
    rows, line_id = [], start_id
    for name, received_at, lines in files:
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, name, no, received_at, text))
            line_id += 1
    return rows


def line_table(spark, files, start_id: int = 0):
    return spark.createDataFrame(line_rows(files, start_id), LINE_TABLE_SCHEMA)


T0 = dt.datetime(2019, 1, 1, 0, 0)

# Master: a padded id, a repeated key with a later price, a quoted comma, a
# short line, an extra eighth field and an unusable price.
MASTER_FILES = [
    ("catalog_full.csv", T0, [
        MASTER_HEADER,
        "1,Drone,$100.00,10,DJI,1,Tech Haven",
        "2,Cable,2.50$,20,Acme,2,Corner Shop",
        "2,Cable,9.99$,20,Acme,2,Corner Shop",
        '3,"Monitor, 27in",$250.00,20,Acme,1,Tech Haven',
        "4,Broken,$5.00,20",
        "5,Gimbal,40,10,DJI,1,Tech Haven,extra",
        "6,Lamp,USD 12.00,10,DJI,1,Tech Haven",
        "   ",
    ]),
    ("catalog_delta.csv", T0 + dt.timedelta(days=30), [
        MASTER_HEADER,
        "0001,Drone v2,$150.00,10,DJI,1,Tech Haven",
        "6,Lamp,12.00,10,DJI,1,Tech Haven",
    ]),
]

# Transactions: a repeated order id, an unmatched first row for an order, a
# padded product id, a renamed customer, a daylight-saving wall time, a bad
# date, a bad quantity, a short line and a blank line.
FEED_FILES = [
    ("pos_a.csv", dt.datetime(2019, 1, 10, 8, 0), [
        FEED_HEADER,
        "1,01/05/19 10:00,1,100,Ada,Female,2",
        "2,01/07/19 09:30,1,101,Bo,Male,1",
        "2,01/08/19 09:30,2,101,Bo,Male,9",
        "3,03/10/19 02:30,2,100,Ada,Female,4",
        "4,04/01/19 00:00,99,100,Ada,Female,1",
        "4,04/01/19 00:05,3,100,Ada,Female,1",
        "",
    ]),
    ("pos_b.csv", dt.datetime(2020, 1, 10, 8, 0), [
        FEED_HEADER,
        "5,12/31/19 23:59, 005 ,100,Ada L,Female,3",
        "6,01/04/20 12:00,1,101,Bo,Male,1",
        "7,06/01/19 12:00,4,101,Bo,Male,1",
        "8,02/30/19 12:00,1,101,Bo,Male,1",
        "9,06/01/19 12:00,1,101,Bo,Male,two",
        "10,06/01/19 12:00",
        "11,06/02/19 12:00,6,102,Cy,,1",
    ]),
]
