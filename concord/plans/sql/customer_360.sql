-- Per billing customer: linked CRM and marketing ids, current statuses, paid and open invoices, refunds.
WITH cust AS (SELECT id, email, lower(email) AS k FROM billing_customer),
crm AS (SELECT cu.id, list_sort(list(DISTINCT c.id)) AS ids FROM cust cu JOIN crm_contact c ON lower(c.email) = cu.k GROUP BY cu.id),
mkt AS (SELECT cu.id, list_sort(list(DISTINCT m.id)) AS ids FROM cust cu JOIN marketing_contact m ON lower(m.property_email) = cu.k GROUP BY cu.id),
st AS (SELECT customer_id, list_sort(list(DISTINCT status)) AS s FROM billing_subscription_history WHERE is_current GROUP BY customer_id),
inv AS (SELECT DISTINCT id, customer_id, status, total FROM billing_invoice),
money AS (SELECT customer_id, sum(CASE WHEN status = 'paid' THEN total END) AS paid,
                 count(CASE WHEN status = 'open' THEN 1 END) AS open_n FROM inv GROUP BY customer_id),
ref AS (SELECT ch.customer_id, sum(r.amount) AS amt FROM billing_refund r JOIN billing_charge ch ON r.charge_id = ch.id
        WHERE r.status = 'succeeded' GROUP BY ch.customer_id)
SELECT cu.id AS customer_id, cu.email, coalesce(crm.ids, []) AS crm_contact_ids, coalesce(mkt.ids, []) AS marketing_ids,
       coalesce(st.s, []) AS current_statuses, CAST(coalesce(money.paid, 0) AS BIGINT) AS paid_total_cents,
       CAST(coalesce(money.open_n, 0) AS BIGINT) AS open_invoice_count, CAST(coalesce(ref.amt, 0) AS BIGINT) AS refunded_cents
FROM cust cu LEFT JOIN crm ON crm.id = cu.id LEFT JOIN mkt ON mkt.id = cu.id LEFT JOIN st ON st.customer_id = cu.id
LEFT JOIN money ON money.customer_id = cu.id LEFT JOIN ref ON ref.customer_id = cu.id
