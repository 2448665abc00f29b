-- uses: flipkart_statement_recon, amazon_statement_recon, paytm_statement_recon
-- Non-equal rows of the three reconciliations.
SELECT 'flipkart' AS marketplace, tenant_id, CAST(NULL AS VARCHAR) AS report_type, order_item_id AS key,
       statement_amount, ledger_amount, difference, recon_class FROM flipkart_statement_recon WHERE recon_class <> 'equal'
UNION ALL
SELECT 'amazon', tenant_id, report_type, invoice_number, statement_amount, ledger_amount, difference, recon_class
FROM amazon_statement_recon WHERE recon_class <> 'equal'
UNION ALL
SELECT 'paytm', tenant_id, NULL, order_id, statement_amount, ledger_amount, difference, recon_class
FROM paytm_statement_recon WHERE recon_class <> 'equal'
