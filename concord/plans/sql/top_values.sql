-- The 20 most frequent raw email values per system; NULL and empty count as values.
WITH v AS (
  SELECT 'crm_contact' AS table_name, 'email' AS column_name, email AS value FROM crm_contact
  UNION ALL SELECT 'billing_customer', 'email', email FROM billing_customer
  UNION ALL SELECT 'marketing_contact', 'property_email', property_email FROM marketing_contact),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rk FROM c)
SELECT table_name, column_name, CAST(rk AS INTEGER) AS value_rank, value, CAST(n AS BIGINT) AS value_count FROM r WHERE rk <= 20
