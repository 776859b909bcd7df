-- Newest paid invoice per subscription, chosen among paid invoices only.
WITH inv AS (SELECT DISTINCT id, subscription_id, total, created FROM billing_invoice
             WHERE subscription_id IS NOT NULL AND status = 'paid'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY created DESC NULLS LAST, id DESC) AS rk FROM inv)
SELECT subscription_id, id AS invoice_id, total, created FROM ranked WHERE rk = 1
