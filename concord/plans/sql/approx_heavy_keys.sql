-- Values (NULL included) holding at least 1% of a key column's rows, counted exactly.
WITH v AS (
  SELECT 'billing_invoice' AS table_name, 'customer_id' AS column_name, customer_id AS value FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'subscription_id', subscription_id FROM billing_invoice
  UNION ALL SELECT 'billing_customer', 'email', email FROM billing_customer
  UNION ALL SELECT 'crm_contact', 'email', email FROM crm_contact
  UNION ALL SELECT 'marketing_contact', 'property_email', property_email FROM marketing_contact),
n AS (SELECT table_name, column_name, count(*) AS total FROM v GROUP BY ALL),
k AS (SELECT table_name, column_name, value, count(*) AS cnt FROM v GROUP BY ALL)
SELECT k.table_name, k.column_name, k.value, CAST(k.cnt AS BIGINT) AS approx_rows
FROM k JOIN n USING (table_name, column_name) WHERE k.cnt >= 0.01 * n.total
