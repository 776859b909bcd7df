-- Re-delivered rows and repeated or conflicting ids per source table (id is the first column).
WITH t AS (
  SELECT 'crm_account' AS table_name, id, md5(CAST(r AS VARCHAR)) AS h FROM crm_account r
  UNION ALL SELECT 'crm_contact', id, md5(CAST(r AS VARCHAR)) FROM crm_contact r
  UNION ALL SELECT 'billing_customer', id, md5(CAST(r AS VARCHAR)) FROM billing_customer r
  UNION ALL SELECT 'billing_subscription_history', id, md5(CAST(r AS VARCHAR)) FROM billing_subscription_history r
  UNION ALL SELECT 'billing_invoice', id, md5(CAST(r AS VARCHAR)) FROM billing_invoice r
  UNION ALL SELECT 'billing_charge', id, md5(CAST(r AS VARCHAR)) FROM billing_charge r
  UNION ALL SELECT 'billing_refund', id, md5(CAST(r AS VARCHAR)) FROM billing_refund r
  UNION ALL SELECT 'marketing_contact', CAST(id AS VARCHAR), md5(CAST(r AS VARCHAR)) FROM marketing_contact r),
per_id AS (SELECT table_name, id, count(*) AS n, count(DISTINCT h) AS versions FROM t GROUP BY ALL)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(versions) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_ids,
       CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_ids
FROM per_id GROUP BY table_name
