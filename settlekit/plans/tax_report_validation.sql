-- Tax report lines with parsed invoice time and the first quarantine reason.
WITH p AS (
  SELECT *, CASE
      WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:?\d{2}|Z)$')
        THEN try_strptime(substr(invoice_date, 1, 10) || ' ' || substr(invoice_date, 12, 8), '%Y-%m-%d %H:%M:%S')
    END AS invoice_ts
  FROM amz_tax_report
)
SELECT order_id, report_type, transaction_type, invoice_number, invoice_ts,
  CASE WHEN invoice_ts IS NULL THEN 'bad date' WHEN invoice_number IS NULL THEN 'no invoice'
       WHEN invoice_amount IS NULL THEN 'no amount' END AS reason
FROM p
