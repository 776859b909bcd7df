-- Churned CRM contacts still billed through a live current subscription, with its newest invoice.
WITH inv AS (
  SELECT DISTINCT id, subscription_id, total, created FROM billing_invoice WHERE subscription_id IS NOT NULL
), latest AS (
  SELECT subscription_id, total, created FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY created DESC NULLS LAST, id DESC) AS rk
    FROM inv) WHERE rk = 1
)
SELECT a.name AS account_name, c.email AS contact_email, s.status AS stripe_subscription_status,
       s.id AS stripe_subscription_id, cu.id AS stripe_customer_id, a.id AS salesforce_account_id,
       s.billing AS stripe_billing_mode, l.total AS recent_invoice_total_cents, l.created AS recent_invoice_created_at
FROM crm_contact c
JOIN crm_account a ON c.account_id = a.id
JOIN billing_customer cu ON lower(c.email) = lower(cu.email)
JOIN billing_subscription_history s ON s.customer_id = cu.id AND s.is_current
LEFT JOIN latest l ON l.subscription_id = s.id
WHERE contains(a.description, '[seed:') AND contains(c.description, 'status=Churned')
  AND s.status IN ('active', 'trialing', 'past_due')
