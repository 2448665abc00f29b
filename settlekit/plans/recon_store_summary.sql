-- uses: flipkart_statement_recon
-- Sales-report reconciliation summarised per tenant and class.
SELECT tenant_id, recon_class, count(*) AS items, sum(statement_amount) AS statement_total,
       sum(ledger_amount) AS ledger_total, sum(abs(difference)) AS abs_difference
FROM flipkart_statement_recon GROUP BY tenant_id, recon_class
