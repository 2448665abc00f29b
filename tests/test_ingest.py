"""Phased sales-report upsert: one-pass fold against stated outcomes, batching, idempotence."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlekit.operators import ingest
from settlekit.plans.ingest_jobs import SheetLedger
from settlekit.sources.tables import LEDGER, SALES_REPORT, Tables

T0 = dt.datetime(2021, 1, 1)


def _report_row(upload, uploaded_h, item, event, amount, inv, order_h=0, sku="SKU:AB\"1'"):
    row = {f.name: None for f in SALES_REPORT.fields}
    row.update(upload_id=upload, uploaded_at=T0 + dt.timedelta(hours=uploaded_h), tenant_id=7, store_id="S1",
               order_id="OD1", order_item_id=item, sku=sku, event_sub_type=event,
               order_date=T0 + dt.timedelta(hours=order_h), item_quantity=-2, final_invoice_amount=amount,
               taxable_value=amount, buyer_invoice_id=inv, buyer_invoice_date=T0, billing_pincode="110001",
               billing_state="X")
    return row


def _ledger_row(sales_id, item, total):
    row = {f.name: None for f in LEDGER.fields}
    row.update(sales_id=sales_id, tenant_id=7, sellerId="S0", order_id="OLD", order_item_id=item, reference_no="OLD",
               created_by="7", staff_note="API", sale_status="Shipped", grand_total=total, total=total, total_items=1,
               invoice_number="OLDINV", sale_date=T0)
    return row


def _frames(spark):
    # Made-up sheets: item A exists twice in the ledger; B is new and first seen as a cancellation;
    # C is new and delivered; D only has an unknown status and is skipped.
    report = [
        _report_row(1, 1, "'A", "Sale", Decimal("-10.00"), "INV1"),
        _report_row(1, 1, "'A", "Cancellation", Decimal("-10.00"), "INV1b"),
        _report_row(1, 1, "B", "Cancellation", Decimal("4.00"), "INV2"),
        _report_row(1, 1, "C", "Sale", Decimal("3.00"), "INV3", order_h=1),
        _report_row(1, 1, "C", "Sale", Decimal("5.00"), "INV3", order_h=2),
        _report_row(1, 1, "D", "Lost", Decimal("1.00"), "INV4"),
        _report_row(2, 5, "B", "Sale", Decimal("6.00"), "INV5"),
        _report_row(2, 5, "A", "Return", Decimal("10.00"), "INV6"),
    ]
    ledger = [_ledger_row(1, "A", Decimal("1.00")), _ledger_row(2, "A", Decimal("2.00")), _ledger_row(3, "Z", Decimal("9.00"))]
    return spark.createDataFrame(report, SALES_REPORT), spark.createDataFrame(ledger, LEDGER)


def _by_item(df):
    return {(r.order_item_id, r.sales_id): r for r in df.collect()}


def test_phased_upsert_outcome(spark):
    report, ledger = _frames(spark)
    out = _by_item(ingest.apply_sheets(ledger, report))
    a1, a2 = out[("A", 1)], out[("A", 2)]
    # Last application of A is the Return of sheet 2; phase-1 fields come from the sheet-1 sale.
    assert a1.sale_status == a2.sale_status == "Return"
    assert a1.grand_total == a2.grand_total == Decimal("10.00") and a1.invoice_number == "INV1"
    assert a1.sellerId == "S1" and a1.staff_note == "API" and a1.sku_code is None
    b = out[("B", None)]
    assert b.sale_status == "Delivered" and b.invoice_number == "INV5" and b.grand_total == Decimal("6.00")
    assert b.sku_code == "AB1" and b.staff_note == "Manual"
    c = out[("C", None)]
    assert c.grand_total == Decimal("5.00") and c.total_items == 2
    assert ("D", None) not in out
    assert out[("Z", 3)].sale_status == "Shipped"
    assert len(out) == 5


def test_new_key_first_seen_as_cancellation_has_no_invoice(spark):
    report, ledger = _frames(spark)
    first_sheet = report.where(F.col("upload_id") == 1)
    b = _by_item(ingest.apply_sheets(ledger, first_sheet))[("B", None)]
    assert b.sale_status == "Cancellation" and b.invoice_number is None and b.invoice_date is None
    assert b.grand_total == Decimal("4.00")


def test_sheet_by_sheet_equals_all_at_once(spark):
    report, ledger = _frames(spark)
    once = ingest.apply_sheets(ledger, report)
    step = ingest.apply_sheets(ingest.apply_sheets(ledger, report.where("upload_id = 1")), report.where("upload_id = 2"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, step.collect()), key=repr)


def test_reapplying_last_sheet_changes_nothing(spark):
    report, ledger = _frames(spark)
    once = ingest.apply_sheets(ledger, report)
    again = ingest.apply_sheets(once, report.where("upload_id = 2"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_lines_without_item_are_inserted_one_by_one(spark):
    report = [_report_row(1, 1, None, "Sale", Decimal("3.00"), "I1"), _report_row(1, 1, None, "Sale", Decimal("3.00"), "I1"),
              _report_row(1, 1, None, "Return", Decimal("4.00"), "I2"), _report_row(2, 2, None, "Sale", Decimal("3.00"), "I1")]
    ledger = [_ledger_row(1, None, Decimal("1.00")), _ledger_row(2, None, Decimal("2.00"))]
    out = ingest.apply_sheets(spark.createDataFrame(ledger, LEDGER), spark.createDataFrame(report, SALES_REPORT)).collect()
    assert sorted((r.sales_id or 0, r.sale_status, r.grand_total, r.invoice_number or "") for r in out) == [
        (0, "Delivered", Decimal("3.00"), "I1"), (0, "Delivered", Decimal("3.00"), "I1"), (0, "Delivered", Decimal("3.00"), "I1"),
        (0, "Return", Decimal("4.00"), ""), (1, "Shipped", Decimal("1.00"), "OLDINV"), (2, "Shipped", Decimal("2.00"), "OLDINV")]


def _pieces(spark):
    # Made-up sheets in pieces: sheet 1 starts before sheet 2 and goes on after it, so sheet 2 has the last word on A.
    # Sheet 3 seems to be the latest until a piece from before all others turns up.
    rows = [
        _report_row(1, 1, "A", "Sale", Decimal("1.00"), "S1"), _report_row(2, 5, "A", "Cancellation", Decimal("2.00"), "S2"),
        _report_row(1, 9, "A", "Return", Decimal("3.00"), "S1late"), _report_row(1, 9, "B", "Sale", Decimal("4.00"), "B1"),
        _report_row(3, 20, "B", "Sale", Decimal("5.00"), "B3"), _report_row(3, 0, "C", "Sale", Decimal("6.00"), "C3"),
        _report_row(3, 20, None, "Sale", Decimal("7.00"), "N3"), _report_row(3, 20, None, "Sale", Decimal("7.00"), "N3"),
    ]
    ledger = spark.createDataFrame([_ledger_row(1, "A", Decimal("9.00")), _ledger_row(2, None, Decimal("8.00"))], LEDGER)
    return spark.createDataFrame(rows, SALES_REPORT), ledger


def test_late_pieces_take_their_sheets_place(spark):
    report, ledger = _pieces(spark)
    out = _by_item(ingest.apply_sheets(ledger, report))
    assert out["A", 1].sale_status == "Cancellation" and out["A", 1].grand_total == Decimal("1.00")
    assert out["B", None].grand_total == Decimal("4.00") and out["B", None].invoice_number == "B1"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pieces_in_any_order_give_the_same_ledger(spark, tmp_path):
    report, ledger = _pieces(spark)
    whole = _rows(ingest.apply_sheets(ledger, report))
    for number, hours in enumerate([(0, 1, 5, 9, 20), (20, 9, 5, 1, 0), (5, 20, 0, 9, 1)]):
        table = SheetLedger(spark, str(tmp_path / str(number)), ledger)
        for hour in hours:
            table.load(report.where(F.col("uploaded_at") == T0 + dt.timedelta(hours=hour)))
        assert _rows(table.ledger.read()) == whole
        table.load(report.where("upload_id = 3"))
        assert _rows(table.ledger.read()) == whole


def test_a_load_adds_its_lines_to_the_kept_ones(spark, tmp_path):
    report, ledger = _pieces(spark)
    table = SheetLedger(spark, str(tmp_path / "ledger"), ledger)
    table.load(report.where("upload_id = 1"))
    kept = set(table.lines.read().inputFiles())
    table.load(report.where("upload_id = 2"))
    assert kept < set(table.lines.read().inputFiles())
    table.LINE_FILES = 1  # from now on every load merges the files
    table.load(report.where("upload_id = 3"))
    assert not kept & set(table.lines.read().inputFiles())
    assert _rows(table.ledger.read()) == _rows(ingest.apply_sheets(ledger, report))


def test_loads_in_two_parts_equal_one_pass(spark, odd, tmp_path):
    t = Tables(spark, odd)
    table = SheetLedger(spark, str(tmp_path / "ledger"), t.ledger_sales)
    late = F.col("uploaded_at") > "2021-06-01 00:00:00"
    table.load(t.fk_sales_report.where(late))
    table.load(t.fk_sales_report.where(~late))
    assert _rows(table.ledger.read()) == _rows(ingest.apply_sheets(t.ledger_sales, t.fk_sales_report))
