-- Report rows whose item key repeats within tenant and event, with the repeat count.
WITH r AS (SELECT upload_id, tenant_id, store_id, event_sub_type, replace(order_item_id, '''', '') AS order_item_id,
                  final_invoice_amount FROM fk_sales_report),
c AS (SELECT *, count(*) OVER (PARTITION BY tenant_id, event_sub_type, order_item_id) AS copies FROM r)
SELECT * FROM c WHERE copies >= 2
