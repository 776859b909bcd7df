-- CRM trials whose active current subscription has a paid invoice; reports the newest paid one.
WITH paid AS (
  SELECT DISTINCT id, subscription_id, total, created FROM billing_invoice
  WHERE subscription_id IS NOT NULL AND status = 'paid'
), latest_paid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY created DESC NULLS LAST, id DESC) AS rk
    FROM paid) WHERE rk = 1
)
SELECT c.email AS contact_email, c.description AS sf_status_note, c.id AS salesforce_contact_id,
       s.status AS stripe_subscription_status, s.id AS stripe_subscription_id,
       lp.total AS last_paid_invoice_total_cents, lp.id AS last_paid_invoice_id,
       lp.created AS last_paid_invoice_created_at
FROM crm_contact c
JOIN billing_customer cu ON lower(c.email) = lower(cu.email)
JOIN billing_subscription_history s ON s.customer_id = cu.id AND s.is_current AND s.status = 'active'
JOIN latest_paid lp ON lp.subscription_id = s.id
WHERE contains(c.description, 'status=Trial')
