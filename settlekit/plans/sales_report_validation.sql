-- Report lines flagged with the first failing reason; one copy of an exact repeat stays valid.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY f) AS copy_no FROM fk_sales_report f),
x AS (
  SELECT upload_id, order_item_id, event_sub_type,
    CASE WHEN order_item_id IS NULL OR replace(order_item_id, '''', '') = '' THEN 'no item id'
         WHEN event_sub_type IS NULL OR event_sub_type NOT IN ('Sale', 'Cancellation', 'Return', 'Return Cancellation') THEN 'unknown event'
         WHEN final_invoice_amount IS NULL THEN 'no amount'
         WHEN copy_no > 1 THEN 'exact repeat' END AS reason
  FROM r
)
SELECT upload_id, order_item_id, event_sub_type, reason IS NULL AS valid, reason FROM x
