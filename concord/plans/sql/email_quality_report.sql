-- Join-key fitness of each system's email column.
WITH v AS (
  SELECT 'crm_contact.email' AS column_name, email AS e FROM crm_contact
  UNION ALL SELECT 'billing_customer.email', email FROM billing_customer
  UNION ALL SELECT 'marketing_contact.property_email', property_email FROM marketing_contact),
k AS (SELECT column_name, lower(e) AS k, count(*) AS n FROM v WHERE e IS NOT NULL AND e <> '' GROUP BY ALL)
SELECT column_name,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE e IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE e = '') AS BIGINT) AS empty_rows,
  CAST(count(*) FILTER (WHERE e <> '' AND e <> regexp_replace(e, '^\s+|\s+$', '', 'g')) AS BIGINT) AS padded_rows,
  CAST(count(*) FILTER (WHERE e <> '' AND NOT contains(e, '@')) AS BIGINT) AS no_at_rows,
  CAST(count(*) FILTER (WHERE length(e) - length(replace(e, '@', '')) >= 2) AS BIGINT) AS multi_at_rows,
  CAST(count(*) FILTER (WHERE e <> lower(e)) AS BIGINT) AS not_lower_rows,
  CAST(coalesce((SELECT sum(n) FROM k WHERE k.column_name = v.column_name AND n >= 2), 0) AS BIGINT) AS shared_rows
FROM v GROUP BY column_name
