-- Distinct, shared and Jaccard overlap of lower-cased email keys for each pair of systems.
WITH a AS (SELECT DISTINCT lower(email) AS k FROM crm_contact WHERE email IS NOT NULL AND email <> ''),
b AS (SELECT DISTINCT lower(email) AS k FROM billing_customer WHERE email IS NOT NULL AND email <> ''),
m AS (SELECT DISTINCT lower(property_email) AS k FROM marketing_contact WHERE property_email IS NOT NULL AND property_email <> ''),
pairs AS (
  SELECT 'crm_contact.email' AS left_column, 'billing_customer.email' AS right_column,
         (SELECT count(*) FROM a) AS l, (SELECT count(*) FROM b) AS r, (SELECT count(*) FROM a JOIN b USING (k)) AS s
  UNION ALL
  SELECT 'crm_contact.email', 'marketing_contact.property_email',
         (SELECT count(*) FROM a), (SELECT count(*) FROM m), (SELECT count(*) FROM a JOIN m USING (k))
  UNION ALL
  SELECT 'billing_customer.email', 'marketing_contact.property_email',
         (SELECT count(*) FROM b), (SELECT count(*) FROM m), (SELECT count(*) FROM b JOIN m USING (k)))
SELECT left_column, right_column, CAST(l AS BIGINT) AS left_distinct, CAST(r AS BIGINT) AS right_distinct,
       CAST(s AS BIGINT) AS shared, CASE WHEN l + r - s <> 0 THEN s / (l + r - s) END AS jaccard
FROM pairs
