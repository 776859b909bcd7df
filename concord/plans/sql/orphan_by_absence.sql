-- Billing customers with a .example.com email that no CRM contact carries, with paid-invoice count.
WITH paid AS (
  SELECT customer_id, count(DISTINCT id) AS n FROM billing_invoice WHERE status = 'paid' GROUP BY customer_id
)
SELECT cu.email, cu.id AS stripe_customer_id, cu.created AS stripe_customer_created,
       CAST(coalesce(p.n, 0) AS BIGINT) AS paid_invoice_count
FROM billing_customer cu
LEFT JOIN paid p ON p.customer_id = cu.id
WHERE cu.email LIKE '%.example.com'
  AND NOT EXISTS (SELECT 1 FROM crm_contact c WHERE lower(c.email) = lower(cu.email))
