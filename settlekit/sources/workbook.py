"""Spreadsheet workbooks (.xlsx) to the sales-report table.

Uploaded workbooks are read as binary files; each task opens its workbooks
with the standard library (an .xlsx file is a zip of XML parts), finds the
sheet by name, and emits its rows typed by the declared sales-report schema.
Spark spreads the files over the executors; nothing passes through the driver.

Upload context that is not in the sheet (upload_id, uploaded_at, tenant_id,
store_id) comes from a manifest of (path, upload_id, uploaded_at, tenant_id,
store_id), joined on the file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.sources.tables import SALES_REPORT

SHEET_NAME = "Sales Report"
#: Rows that a task hands over at a time.
ROWS_AT_ONCE = 10_000

# Column titles of the marketplace's "Sales Report" sheet and the table column each fills.
SHEET_HEADERS = {
    "Order ID": "order_id",
    "Order Item ID": "order_item_id",
    "Fulfilment Type": "fulfilment_type",
    "Product Title/Description": "product_title",
    "FSN": "fsn",
    "SKU": "sku",
    "HSN Code": "hsn_code",
    "Event Type": "event_type",
    "Event Sub Type": "event_sub_type",
    "Order Date": "order_date",
    "Order Approval Date": "order_approval_date",
    "Item Quantity": "item_quantity",
    "Price before discount": "price_before_discount",
    "Shipping Charges": "shipping_charges",
    "Final Invoice Amount (Price after discount+Shipping Charges)": "final_invoice_amount",
    "Taxable Value (Final Invoice Amount -Taxes)": "taxable_value",
    "IGST Rate": "igst_rate",
    "IGST Amount": "igst_amount",
    "CGST Rate": "cgst_rate",
    "CGST Amount": "cgst_amount",
    "SGST Rate (or UTGST as applicable)": "sgst_rate",
    "SGST Amount (Or UTGST as applicable)": "sgst_amount",
    "CST Rate": "cst_rate",
    "CST Amount": "cst_amount",
    "Buyer Invoice ID": "buyer_invoice_id",
    "Buyer Invoice Date": "buyer_invoice_date",
    "Buyer Invoice Amount": "buyer_invoice_amount",
    "Seller Share": "seller_share",
    "Customer's Billing Pincode": "billing_pincode",
    "Customer's Billing State": "billing_state",
    "Customer's Delivery Pincode": "delivery_pincode",
    "Customer's Delivery State": "delivery_state",
    "Order Shipped From (State)": "shipped_from_state",
}
CONTEXT_COLUMNS = ("upload_id", "uploaded_at", "tenant_id", "store_id")
SHEET_COLUMNS = [f.name for f in SALES_REPORT.fields if f.name not in CONTEXT_COLUMNS]


def _raw_schema() -> T.StructType:
    return T.StructType([T.StructField("path", T.StringType())]
                        + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS])


def read_sheets(spark: SparkSession, paths: str | list[str], sheet: str = SHEET_NAME) -> DataFrame:
    """Raw text cells of the named sheet of every workbook under ``paths`` (one row per sheet row)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    headers = {k.strip().lower(): v for k, v in SHEET_HEADERS.items()}
    columns = list(SHEET_COLUMNS)

    def parse(batches):
        import io
        import re
        import xml.etree.ElementTree as ET
        import zipfile

        import pandas as pd

        ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
              "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
              "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

        def col_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n - 1

        def text_of(node):
            return "".join(t.text or "" for t in node.iter(f"{{{ns['m']}}}t"))

        def rows_of(content):
            z = zipfile.ZipFile(io.BytesIO(content))
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            target = None
            for s in wb.iter(f"{{{ns['m']}}}sheet"):
                if s.get("name") == sheet:
                    rid = s.get(f"{{{ns['r']}}}id")
                    for rel in rels.iter(f"{{{ns['p']}}}Relationship"):
                        if rel.get("Id") == rid:
                            target = rel.get("Target")
            if target is None:
                return []
            target = target.lstrip("/")
            target = target if target.startswith("xl/") else "xl/" + target
            shared = []
            if "xl/sharedStrings.xml" in z.namelist():
                sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [text_of(si) for si in sst.iter(f"{{{ns['m']}}}si")]
            out = []
            for row in ET.fromstring(z.read(target)).iter(f"{{{ns['m']}}}row"):
                cells = {}
                for c in row.iter(f"{{{ns['m']}}}c"):
                    kind, v = c.get("t"), c.find("m:v", ns)
                    if kind == "s" and v is not None:
                        val = shared[int(v.text)]
                    elif kind == "inlineStr":
                        val = text_of(c)
                    else:
                        val = v.text if v is not None else None
                    cells[col_index(c.get("r"))] = val
                out.append(cells)
            return out

        for pdf in batches:
            records = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = rows_of(bytes(content))
                if not rows:
                    continue
                head = {i: headers.get((t or "").strip().lower()) for i, t in rows[0].items()}
                for cells in rows[1:]:
                    rec = {c: None for c in columns}
                    for i, val in cells.items():
                        name = head.get(i)
                        if name is not None:
                            rec[name] = val
                    rec["path"] = path
                    records.append(rec)
                    if len(records) == ROWS_AT_ONCE:
                        yield pd.DataFrame(records, columns=["path", *columns])
                        records = []
            yield pd.DataFrame(records, columns=["path", *columns])

    return files.select("path", "content").mapInPandas(parse, _raw_schema())


def _typed(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.TimestampNTZType):
        serial = col.try_cast("double")
        # Excel serial day numbers count from 1899-12-30; text cells are parsed as ISO timestamps.
        from_serial = F.timestamp_seconds(((serial - F.lit(25569.0)) * F.lit(86400.0)).cast("decimal(20,6)"))
        return F.when(serial.isNotNull(), from_serial.cast("timestamp_ntz")).otherwise(
            F.try_to_timestamp(col).cast("timestamp_ntz"))
    return col.try_cast(dtype)


def sheet_rows(spark: SparkSession, paths: str | list[str], manifest: DataFrame) -> DataFrame:
    """Workbook rows in the declared sales-report schema, with upload context from ``manifest``."""
    raw = read_sheets(spark, paths)
    typed = raw.select("path", *[_typed(f.name, f.dataType).alias(f.name) for f in SALES_REPORT.fields
                                 if f.name not in CONTEXT_COLUMNS])
    ctx = manifest.select("path", *[F.col(c).cast(SALES_REPORT[c].dataType).alias(c) for c in CONTEXT_COLUMNS])
    joined = typed.join(ctx, "path", "inner")
    return joined.select(*[f.name for f in SALES_REPORT.fields])
