-- Rows per value of the categorical status and type columns; NULL is its own value.
WITH v AS (
  SELECT 'crm_account' AS table_name, 'type' AS column_name, type AS value FROM crm_account
  UNION ALL SELECT 'crm_account', 'status', status FROM crm_account
  UNION ALL SELECT 'billing_subscription_history', 'status', status FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'billing', billing FROM billing_subscription_history
  UNION ALL SELECT 'billing_invoice', 'status', status FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'currency', currency FROM billing_invoice
  UNION ALL SELECT 'billing_charge', 'status', status FROM billing_charge
  UNION ALL SELECT 'billing_refund', 'status', status FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'reason', reason FROM billing_refund
  UNION ALL SELECT 'marketing_contact', 'property_tk_current_sequence', property_tk_current_sequence FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_hs_lead_status', property_hs_lead_status FROM marketing_contact)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM v GROUP BY ALL
