-- Orphans by absence, minus customers whose email is the marketing side of an identity fracture.
WITH paid AS (
  SELECT customer_id, count(DISTINCT id) AS n FROM billing_invoice WHERE status = 'paid' GROUP BY customer_id
), m AS (
  SELECT DISTINCT id, property_email, property_firstname, property_lastname FROM marketing_contact
), fracture AS (
  SELECT DISTINCT lower(m.property_email) AS k
  FROM crm_contact c
  JOIN m ON lower(c.first_name) = lower(m.property_firstname)
        AND lower(c.last_name) = lower(m.property_lastname)
        AND lower(c.email) <> lower(m.property_email)
        AND (string_split(c.email, '@'))[2] = (string_split(m.property_email, '@'))[2]
)
SELECT cu.email, cu.id AS stripe_customer_id, cu.created AS stripe_customer_created,
       CAST(coalesce(p.n, 0) AS BIGINT) AS paid_invoice_count
FROM billing_customer cu
LEFT JOIN paid p ON p.customer_id = cu.id
WHERE cu.email LIKE '%.example.com'
  AND NOT EXISTS (SELECT 1 FROM crm_contact c WHERE lower(c.email) = lower(cu.email))
  AND lower(cu.email) NOT IN (SELECT k FROM fracture)
