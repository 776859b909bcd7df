-- Newest invoice per subscription (NULL created loses, ties by greatest id) and distinct invoice count.
WITH inv AS (SELECT DISTINCT id, subscription_id, status, total, created FROM billing_invoice WHERE subscription_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY created DESC NULLS LAST, id DESC) AS rk,
                  count(*) OVER (PARTITION BY subscription_id) AS n FROM inv)
SELECT subscription_id, id AS invoice_id, status, total, created, CAST(n AS BIGINT) AS invoice_count FROM ranked WHERE rk = 1
