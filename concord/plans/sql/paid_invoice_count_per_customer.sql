-- Distinct paid invoices and their total per billing customer, zero when none.
WITH paid AS (SELECT DISTINCT id, customer_id, total FROM billing_invoice WHERE status = 'paid')
SELECT c.id AS customer_id, CAST(count(p.id) AS BIGINT) AS paid_invoice_count,
       CAST(coalesce(sum(p.total), 0) AS BIGINT) AS paid_total_cents
FROM billing_customer c LEFT JOIN paid p ON p.customer_id = c.id GROUP BY c.id
