"""Sales-report sheets into the ledger: cleaning, column mapping and the phased upsert.

A sheet applies in four status phases - Delivered, Cancellation, Return,
Return Cancellation - each an insert-or-update keyed by (tenant_id,
order_item_id). Phase 1 may update the invoice and amount columns; phases 2-4
update only the identity and status columns, and their inserts carry no
invoice number or date.

A sheet is the rows of one upload_id, and its time is the earliest upload time
among them, whatever pieces it arrives in. Sheets apply by time, then upload_id.
Applying them one phase at a time is a fold over (sheet, phase, row) order with a
closed form:

* identity and status columns come from the last line of the key,
* invoice/amount columns from the last phase-1 line, else they stay as they
  are (existing rows) or as first inserted (new keys),
* a new key's remaining columns come from its first line.

So all that has to be kept of a sheet is the last, last phase-1 and first line of
each key (`sheet_lines`). These merge in any order, and the order among sheets is
settled only when the ledger is computed: a piece that comes late, or one that
moves its sheet to an earlier time, takes its place as if it had always been there.

A line without an item key matches nothing; each is inserted as a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PHASES = ("Delivered", "Cancellation", "Return", "Return Cancellation")
# Report columns the ledger load never uses.
UNUSED_REPORT_COLUMNS = (
    "order_approval_date", "delivery_pincode", "delivery_state", "shipped_from_state",
    "cst_rate", "cst_amount", "price_before_discount", "buyer_invoice_amount",
)
IDENTITY_COLS = ("order_id", "reference_no", "created_by", "sellerId", "sale_status", "order_item_id")
PHASE1_COLS = ("invoice_number", "invoice_date", "total_items", "grand_total", "total", "pin_code", "state")
INSERT_ONLY_COLS = ("staff_note", "sale_date", "sku_code")
LEDGER_OUT = (
    "sales_id", "tenant_id", "sellerId", "order_id", "order_item_id", "reference_no", "created_by", "staff_note",
    "sale_status", "grand_total", "total", "total_items", "invoice_number", "invoice_date", "sale_date", "pin_code",
    "state", "sku_code",
)


def scrub(c: Column) -> Column:
    """Remove 'SKU:', then '"', then "'" from a text cell (three passes, in that order)."""
    for unwanted in ("SKU:", '"', "'"):
        c = F.replace(c, F.lit(unwanted), F.lit(""))
    return c


def map_sheet_rows(report: DataFrame) -> DataFrame:
    """Report lines as ledger columns plus phase and application order; other statuses dropped."""
    kept = report.drop(*UNUSED_REPORT_COLUMNS)
    # Every text cell is scrubbed; only the cells that reach the ledger are computed (column pruning).
    cleaned = kept.select(*[scrub(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                            else F.col(f.name) for f in kept.schema.fields])
    status = F.when(F.col("event_sub_type") == "Sale", F.lit("Delivered")).otherwise(F.col("event_sub_type"))
    phase = F.array_position(F.array(*[F.lit(p) for p in PHASES]), status).cast("int")
    mapped = cleaned.select(
        "tenant_id", "upload_id", "uploaded_at",
        F.col("store_id").alias("sellerId"), "order_id", "order_item_id",
        F.col("order_id").alias("reference_no"), F.col("tenant_id").cast("string").alias("created_by"),
        F.lit("Manual").alias("staff_note"), status.alias("sale_status"),
        F.abs(F.col("final_invoice_amount")).alias("grand_total"), F.abs(F.col("taxable_value")).alias("total"),
        F.abs(F.col("item_quantity")).alias("total_items"),
        F.col("buyer_invoice_id").alias("invoice_number"), F.col("buyer_invoice_date").alias("invoice_date"),
        F.col("order_date").alias("sale_date"), F.col("billing_pincode").alias("pin_code"),
        F.col("billing_state").alias("state"), F.col("sku").alias("sku_code"), phase.alias("phase"),
    )
    # Deterministic order among rows tied on every ordering column.
    mapped = mapped.withColumn("line_hash", F.xxhash64(*[F.col(c) for c in mapped.columns]))
    return mapped.where(F.col("phase") > 0)


#: What identifies a kept line: the item, or the line itself where it has none.
LINE_KEYS = ("tenant_id", "item_key", "upload_id")


def sheet_lines(report: DataFrame) -> DataFrame:
    """Per tenant, item and sheet: the last, the last phase-1 and the first line, each behind its place in the sheet.

    Equal lines without an item are one row, with their number in `copies`.
    """
    mapped = map_sheet_rows(report)
    place = [F.col(c) for c in ("phase", "sale_date", "invoice_number", "uploaded_at", "line_hash")]
    item = F.coalesce(F.concat(F.lit("item "), "order_item_id"), F.concat(F.lit("line "), F.col("line_hash").cast("string")))
    first = F.struct(*place, *[F.col(c).alias(f"new_{c}") for c in (*PHASE1_COLS, *INSERT_ONLY_COLS)])
    return mapped.groupBy("tenant_id", item.alias("item_key"), "upload_id").agg(
        F.max(F.struct(*place, *[F.col(c).alias(f"new_{c}") for c in IDENTITY_COLS])).alias("last"),
        F.max(F.when(F.col("phase") == 1, F.struct(*place, *[F.col(c).alias(f"new_{c}") for c in PHASE1_COLS]))).alias("last_p1"),
        F.min(first).alias("first"), F.count("*").alias("copies"),
    )


def merged_lines(lines: DataFrame) -> DataFrame:
    """One row per tenant, item and sheet from several results of `sheet_lines`, in any order and also repeated."""
    return lines.groupBy(*LINE_KEYS).agg(F.max("last").alias("last"), F.max("last_p1").alias("last_p1"), F.min("first").alias("first"), F.max("copies").alias("copies"))


def sheet_times(report: DataFrame) -> DataFrame:
    """(upload_id, sheet_time): the earliest upload time of each sheet."""
    return report.groupBy("upload_id").agg(F.min("uploaded_at").alias("sheet_time"))


def ledger_after(ledger: DataFrame, lines: DataFrame, times: DataFrame) -> DataFrame:
    """The ledger after the kept lines of all sheets, applied by sheet time and upload_id.

    ``lines`` may be several results of `sheet_lines`, in any order and also repeated.
    """
    def at(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct("sheet_time", "upload_id", side))

    folded = lines.join(times, "upload_id").groupBy(F.col("tenant_id").alias("_f_tenant"), "item_key").agg(
        F.max(at("last"))["last"].alias("last"), F.max(at("last_p1"))["last_p1"].alias("last_p1"),
        F.min(at("first"))["first"].alias("first"), F.max("copies").alias("copies"),
    )
    # A ledger row without an item gets a key of its own, so that such rows neither match nor meet in one task.
    own = F.coalesce(F.concat(F.lit("item "), "order_item_id"), F.concat(F.lit("row "), F.col("sales_id").cast("string")), F.lit("row"))
    led = ledger.select(*LEDGER_OUT).withColumn("_lk", own)
    joined = led.join(folded, (led["tenant_id"] == folded["_f_tenant"]) & (led["_lk"] == folded["item_key"]), "full_outer")
    existing = F.col("_lk").isNotNull()
    touched = F.col("item_key").isNotNull()
    has_p1 = F.col("last_p1").isNotNull()
    repeats = F.when(F.col("item_key").startswith("line "), F.col("copies").cast("int")).otherwise(1)

    def pick(c: str) -> Column:
        if c == "sales_id":
            return F.col("sales_id")
        if c == "tenant_id":
            return F.coalesce(F.col("tenant_id"), F.col("_f_tenant"))
        if c in IDENTITY_COLS:
            return F.when(touched, F.col(f"last.new_{c}")).otherwise(F.col(c))
        inserted = F.col(f"first.new_{c}")
        if c in PHASE1_COLS:
            if c in ("invoice_number", "invoice_date"):
                inserted = F.when(F.col("first.phase") == 1, inserted)
            return F.when(touched & has_p1, F.col(f"last_p1.new_{c}")).when(existing, F.col(c)).otherwise(inserted)
        return F.when(existing, F.col(c)).otherwise(inserted)

    return joined.select(*[pick(c).alias(c) for c in LEDGER_OUT], F.explode(F.array_repeat(F.lit(0), repeats)).alias("_copy")).drop("_copy")


def apply_sheets(ledger: DataFrame, report: DataFrame) -> DataFrame:
    """The ledger after applying every sheet of ``report``, each of which must be complete."""
    return ledger_after(ledger, sheet_lines(report), sheet_times(report))
