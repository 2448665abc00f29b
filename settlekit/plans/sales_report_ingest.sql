-- Ledger after applying every sheet (the rows of one upload_id) by its earliest upload time, then upload_id, in phases
-- Delivered, Cancellation, Return, Return Cancellation, rows of a phase by order date, invoice id and own upload time.
-- Lines without an item match nothing and are inserted one by one.
WITH s AS (
  SELECT tenant_id, upload_id, uploaded_at, min(uploaded_at) OVER (PARTITION BY upload_id) AS sheet_time, order_date, buyer_invoice_date, final_invoice_amount, taxable_value,
         item_quantity,
         replace(replace(replace(store_id, 'SKU:', ''), '"', ''), '''', '') AS store_id,
         replace(replace(replace(order_id, 'SKU:', ''), '"', ''), '''', '') AS order_id,
         replace(replace(replace(order_item_id, 'SKU:', ''), '"', ''), '''', '') AS order_item_id,
         replace(replace(replace(event_sub_type, 'SKU:', ''), '"', ''), '''', '') AS event_sub_type,
         replace(replace(replace(buyer_invoice_id, 'SKU:', ''), '"', ''), '''', '') AS buyer_invoice_id,
         replace(replace(replace(billing_pincode, 'SKU:', ''), '"', ''), '''', '') AS billing_pincode,
         replace(replace(replace(billing_state, 'SKU:', ''), '"', ''), '''', '') AS billing_state,
         replace(replace(replace(sku, 'SKU:', ''), '"', ''), '''', '') AS sku
  FROM fk_sales_report
), m AS (
  SELECT tenant_id, sheet_time, uploaded_at, upload_id, order_item_id, store_id AS sellerId, order_id, order_id AS reference_no,
         CAST(tenant_id AS VARCHAR) AS created_by, 'Manual' AS staff_note,
         CASE WHEN event_sub_type = 'Sale' THEN 'Delivered' ELSE event_sub_type END AS sale_status,
         abs(final_invoice_amount) AS grand_total, abs(taxable_value) AS total, abs(item_quantity) AS total_items,
         buyer_invoice_id AS invoice_number, buyer_invoice_date AS invoice_date, order_date AS sale_date,
         billing_pincode AS pin_code, billing_state AS state, sku AS sku_code,
         CASE WHEN event_sub_type = 'Sale' THEN 1 WHEN event_sub_type = 'Cancellation' THEN 2
              WHEN event_sub_type = 'Return' THEN 3 WHEN event_sub_type = 'Return Cancellation' THEN 4 END AS phase
  FROM s
), n AS (SELECT * FROM m WHERE phase IS NOT NULL),
a AS (SELECT * FROM n WHERE order_item_id IS NOT NULL),
last_app AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY tenant_id, order_item_id ORDER BY sheet_time DESC,
    upload_id DESC, phase DESC, sale_date DESC NULLS LAST, invoice_number DESC NULLS LAST, uploaded_at DESC) = 1
), last_p1 AS (
  SELECT * FROM a WHERE phase = 1 QUALIFY row_number() OVER (PARTITION BY tenant_id, order_item_id ORDER BY
    sheet_time DESC, upload_id DESC, sale_date DESC NULLS LAST, invoice_number DESC NULLS LAST, uploaded_at DESC) = 1
), first_app AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY tenant_id, order_item_id ORDER BY sheet_time ASC,
    upload_id ASC, phase ASC, sale_date ASC NULLS FIRST, invoice_number ASC NULLS FIRST, uploaded_at ASC) = 1
), k AS (
  SELECT f.tenant_id, f.order_item_id AS k,
         l.order_id AS l_order_id, l.reference_no AS l_reference_no, l.created_by AS l_created_by,
         l.sellerId AS l_sellerId, l.sale_status AS l_sale_status, l.order_item_id AS l_order_item_id,
         p.order_item_id IS NOT NULL AS has_p1,
         p.invoice_number AS p_invoice_number, p.invoice_date AS p_invoice_date, p.total_items AS p_total_items,
         p.grand_total AS p_grand_total, p.total AS p_total, p.pin_code AS p_pin_code, p.state AS p_state,
         f.phase AS f_phase, f.invoice_number AS f_invoice_number, f.invoice_date AS f_invoice_date,
         f.total_items AS f_total_items, f.grand_total AS f_grand_total, f.total AS f_total, f.pin_code AS f_pin_code,
         f.state AS f_state, f.staff_note AS f_staff_note, f.sale_date AS f_sale_date, f.sku_code AS f_sku_code
  FROM first_app f
  JOIN last_app l ON l.tenant_id = f.tenant_id AND l.order_item_id = f.order_item_id
  LEFT JOIN last_p1 p ON p.tenant_id = f.tenant_id AND p.order_item_id = f.order_item_id
), j AS (
  SELECT g.*, k.*, g.tenant_id IS NOT NULL AS existing, k.tenant_id IS NOT NULL AS touched
  FROM ledger_sales g FULL OUTER JOIN k ON g.tenant_id = k.tenant_id AND g.order_item_id = k.k
)
SELECT sales_id, coalesce(j.tenant_id, j.tenant_id_1) AS tenant_id,
  CASE WHEN touched THEN l_sellerId ELSE sellerId END AS sellerId,
  CASE WHEN touched THEN l_order_id ELSE order_id END AS order_id,
  CASE WHEN touched THEN l_order_item_id ELSE order_item_id END AS order_item_id,
  CASE WHEN touched THEN l_reference_no ELSE reference_no END AS reference_no,
  CASE WHEN touched THEN l_created_by ELSE created_by END AS created_by,
  CASE WHEN existing THEN staff_note ELSE f_staff_note END AS staff_note,
  CASE WHEN touched THEN l_sale_status ELSE sale_status END AS sale_status,
  CASE WHEN touched AND has_p1 THEN p_grand_total WHEN existing THEN grand_total ELSE f_grand_total END AS grand_total,
  CASE WHEN touched AND has_p1 THEN p_total WHEN existing THEN total ELSE f_total END AS total,
  CASE WHEN touched AND has_p1 THEN p_total_items WHEN existing THEN total_items ELSE f_total_items END AS total_items,
  CASE WHEN touched AND has_p1 THEN p_invoice_number WHEN existing THEN invoice_number
       WHEN f_phase = 1 THEN f_invoice_number END AS invoice_number,
  CASE WHEN touched AND has_p1 THEN p_invoice_date WHEN existing THEN invoice_date
       WHEN f_phase = 1 THEN f_invoice_date END AS invoice_date,
  CASE WHEN existing THEN sale_date ELSE f_sale_date END AS sale_date,
  CASE WHEN touched AND has_p1 THEN p_pin_code WHEN existing THEN pin_code ELSE f_pin_code END AS pin_code,
  CASE WHEN touched AND has_p1 THEN p_state WHEN existing THEN state ELSE f_state END AS state,
  CASE WHEN existing THEN sku_code ELSE f_sku_code END AS sku_code
FROM j
UNION ALL
SELECT NULL, tenant_id, sellerId, order_id, NULL, reference_no, created_by, staff_note, sale_status, grand_total, total, total_items,
  CASE WHEN phase = 1 THEN invoice_number END, CASE WHEN phase = 1 THEN invoice_date END, sale_date, pin_code, state, sku_code
FROM n WHERE order_item_id IS NULL
