WITH lines AS (
  SELECT *, CASE WHEN event_sub_type IN ('Sale', 'Return Cancellation') THEN 1 ELSE -1 END AS sign
  FROM (SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at) FROM fk_sales_report)
  WHERE event_sub_type IN ('Sale', 'Return Cancellation', 'Cancellation', 'Return'))
SELECT tenant_id, strftime(order_date, '%Y_%m') AS month_key,
       coalesce(nullif(upper(trim(delivery_state, E' \t\n\r')), ''), 'UNKNOWN') AS place_of_supply,
       CAST(round(coalesce(igst_rate, 0) + coalesce(cgst_rate, 0) + coalesce(sgst_rate, 0), 2) AS DECIMAL(5,2)) AS tax_rate,
       count(*) AS lines, coalesce(sum(sign * abs(taxable_value)), 0) AS taxable_value, coalesce(sum(sign * abs(igst_amount)), 0) AS igst,
       coalesce(sum(sign * abs(cgst_amount)), 0) AS cgst, coalesce(sum(sign * abs(sgst_amount)), 0) AS sgst
FROM lines GROUP BY ALL
