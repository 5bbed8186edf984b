"""Validation, master reduction, enrichment and order rules on hand-written files."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import FEED_FILES, MASTER_FILES, line_table
from tillstar.operators import enrich, master, orders, validate


def load(spark):
    feed = line_table(spark, FEED_FILES)
    mast = line_table(spark, MASTER_FILES, start_id=1000)
    records = validate.parse_feed_records(feed)
    current = master.current_master(validate.validate_master_records(mast))
    return feed, mast, records, current


def test_feed_reasons(spark):
    _, _, records, _ = load(spark)
    rows = records.collect()
    reasons = {r["order_id"]: r["reject_reason"] for r in rows if r["reject_reason"]}
    assert reasons == {8: "bad_order_ts", 9: "bad_quantity", 10: "too_few_fields"}
    assert sum(r["reject_reason"] is None for r in rows) == 10
    assert len(rows) == 13  # headers and the blank line are not data


def test_rejected_rows_keep_parsed_fields(spark):
    _, _, records, _ = load(spark)
    row = records.where(F.col("order_id") == 9).first()
    assert row["quantity"] is None and row["customer_id"] == 101
    assert row["order_ts"] == dt.datetime(2019, 6, 1, 12, 0)


def test_master_rules(spark):
    _, mast, _, current = load(spark)
    rejects = {r["line"]: r["reject_reason"] for r in validate.master_rejects(mast).collect()}
    assert rejects == {"4,Broken,$5.00,20": "too_few_fields",
                       "6,Lamp,USD 12.00,10,DJI,1,Tech Haven": "bad_price"}
    prices = {r["product_id"]: r["unit_price"] for r in current.collect()}
    # First valid row wins; a rejected row never wins nor hides a later valid one.
    assert prices == {1: Decimal("100.00"), 2: Decimal("2.50"), 3: Decimal("250.00"),
                      5: Decimal("40.00"), 6: Decimal("12.00")}
    names = {r["product_id"]: r["product_name"] for r in current.collect()}
    assert names[3] == "Monitor, 27in"


def test_enrich_dedup_and_unmatched(spark):
    _, _, records, current = load(spark)
    valid = validate.valid_transactions(records)
    enriched = enrich.enrich_transactions(valid, current)
    unmatched = enrich.unmatched_transactions(valid, current)
    assert sorted(r["order_id"] for r in unmatched.collect()) == [4, 7]
    sales = orders.dedup_orders(enriched)
    by_order = {r["order_id"]: r for r in sales.collect()}
    assert sorted(by_order) == [1, 2, 3, 4, 5, 6, 11]
    assert by_order[2]["product_id"] == 1          # the first arrival wins
    assert by_order[4]["product_id"] == 3          # the unmatched row did not claim id 4
    assert by_order[5]["product_id"] == 5          # padded id matches
    assert by_order[3]["order_ts"] == dt.datetime(2019, 3, 10, 2, 30)
    assert by_order[11]["gender"] is None
    assert by_order[1]["revenue"] == Decimal("200.00")
    assert by_order[6]["is_weekend"] is True and by_order[6]["quarter"] == 1


def test_outcomes_account_for_every_line(spark):
    feed, mast, records, current = load(spark)
    held = spark.createDataFrame([(6,), (999,)], "order_id bigint")
    counts = {r["outcome"]: (r["n_lines"], r["total_units"])
              for r in orders.load_outcome_counts(records, current, held).collect()}
    assert counts == {"rejected": (3, 1), "unmatched": (2, 2), "duplicate": (1, 9),
                      "already_loaded": (1, 1), "loaded": (6, 12)}


def test_duplicate_orders_report(spark):
    _, _, records, _ = load(spark)
    dup = {r["order_id"]: r for r in orders.duplicate_orders(validate.valid_transactions(records))
           .collect()}
    assert sorted(dup) == [2, 4]
    assert dup[2]["n_versions"] == 2 and dup[2]["first_line_no"] == 3


def test_master_price_history(spark):
    _, mast, _, _ = load(spark)
    history = master.master_price_history(validate.validate_master_records(mast))
    got = {(r["product_id"], r["unit_price"]): (r["n_lines"], r["in_use"]) for r in history.collect()}
    assert got[(1, Decimal("100.00"))] == (1, True)
    assert got[(1, Decimal("150.00"))] == (1, False)
    assert got[(2, Decimal("2.50"))] == (1, True) and got[(2, Decimal("9.99"))] == (1, False)
    assert (6, Decimal("12.00")) in got and got[(6, Decimal("12.00"))][1] is True


def test_enriched_lines_read_back_to_the_same_values(spark):
    from tillstar.functions.csv_fields import split_fields
    from tillstar.functions.parsing import parse_int, parse_long, parse_order_ts, parse_price
    from tillstar.sources.enriched_files import enriched_lines
    _, _, records, current = load(spark)
    enriched = enrich.enrich_transactions(validate.valid_transactions(records), current)
    f = split_fields(F.col("line"))

    def text(i):
        return F.when(f[i] != "", f[i])
    back = enriched_lines(enriched).select(
        "source_file", "line_no", parse_long(f[0]).alias("order_id"),
        parse_order_ts(f[1]).alias("order_ts"), parse_long(f[2]).alias("product_id"),
        parse_long(f[3]).alias("customer_id"), text(4).alias("customer_name"),
        text(5).alias("gender"), parse_int(f[6]).alias("quantity"),
        text(7).alias("product_name"), parse_price(f[8]).alias("unit_price"),
        parse_long(f[9]).alias("supplier_id"), text(10).alias("supplier_name"),
        parse_long(f[11]).alias("store_id"), text(12).alias("store_name"))
    want = enriched.drop("received_at").select(*back.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    quoted = [r["line"] for r in enriched_lines(enriched).collect() if "Monitor" in r["line"]]
    assert quoted and '"Monitor, 27in"' in quoted[0]
