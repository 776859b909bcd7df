-- Billing customers whose marketing contact carries marker D005, with their paid-invoice count.
WITH m AS (
  SELECT DISTINCT id, property_email, property_tk_seed_id FROM marketing_contact WHERE property_tk_seed_id = 'D005'
), paid AS (
  SELECT customer_id, count(DISTINCT id) AS n FROM billing_invoice WHERE status = 'paid' GROUP BY customer_id
)
SELECT cu.email, cu.id AS stripe_customer_id, m.property_tk_seed_id, m.id AS hubspot_contact_id,
       CAST(coalesce(p.n, 0) AS BIGINT) AS paid_invoice_count
FROM billing_customer cu
JOIN m ON lower(cu.email) = lower(m.property_email)
LEFT JOIN paid p ON p.customer_id = cu.id
