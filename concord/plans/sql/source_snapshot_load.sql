-- Rows landed, distinct rows (every column compared, NULLs equal) and repeats per source table.
WITH s AS (
  SELECT 'crm_account' AS table_name, (SELECT count(*) FROM crm_account) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_account)) AS w
  UNION ALL SELECT 'crm_contact', (SELECT count(*) FROM crm_contact), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_contact))
  UNION ALL SELECT 'billing_customer', (SELECT count(*) FROM billing_customer), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_customer))
  UNION ALL SELECT 'billing_subscription_history', (SELECT count(*) FROM billing_subscription_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_subscription_history))
  UNION ALL SELECT 'billing_invoice', (SELECT count(*) FROM billing_invoice), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_invoice))
  UNION ALL SELECT 'billing_charge', (SELECT count(*) FROM billing_charge), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_charge))
  UNION ALL SELECT 'billing_refund', (SELECT count(*) FROM billing_refund), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_refund))
  UNION ALL SELECT 'marketing_contact', (SELECT count(*) FROM marketing_contact), (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_contact)))
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(w AS BIGINT) AS rows_written, CAST(r - w AS BIGINT) AS repeated_rows_dropped
FROM s
