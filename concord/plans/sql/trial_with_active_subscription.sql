-- CRM trials with an active current subscription, one row per distinct invoice of it (or one NULL row).
WITH inv AS (
  SELECT DISTINCT id, subscription_id, total FROM billing_invoice WHERE subscription_id IS NOT NULL
)
SELECT c.email AS contact_email, c.description AS sf_status_note, s.status AS stripe_subscription_status,
       i.total AS last_stripe_invoice_total
FROM crm_contact c
JOIN billing_customer cu ON lower(c.email) = lower(cu.email)
JOIN billing_subscription_history s ON s.customer_id = cu.id AND s.is_current AND s.status = 'active'
LEFT JOIN inv i ON i.subscription_id = s.id
WHERE contains(c.description, 'status=Trial')
