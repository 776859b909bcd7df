-- Exact rows, NULLs and distinct non-NULL values of every column of the eight source tables.
WITH s AS (
  SELECT 'crm_account' AS t, 'id' AS c, count(*) AS r, count(id) AS nn, count(DISTINCT id) AS d FROM crm_account
  UNION ALL SELECT 'crm_account', 'name', count(*), count(name), count(DISTINCT name) FROM crm_account
  UNION ALL SELECT 'crm_account', 'type', count(*), count(type), count(DISTINCT type) FROM crm_account
  UNION ALL SELECT 'crm_account', 'description', count(*), count(description), count(DISTINCT description) FROM crm_account
  UNION ALL SELECT 'crm_account', 'status', count(*), count(status), count(DISTINCT status) FROM crm_account
  UNION ALL SELECT 'crm_account', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM crm_account
  UNION ALL SELECT 'crm_contact', 'id', count(*), count(id), count(DISTINCT id) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'account_id', count(*), count(account_id), count(DISTINCT account_id) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'first_name', count(*), count(first_name), count(DISTINCT first_name) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'last_name', count(*), count(last_name), count(DISTINCT last_name) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'email', count(*), count(email), count(DISTINCT email) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'description', count(*), count(description), count(DISTINCT description) FROM crm_contact
  UNION ALL SELECT 'crm_contact', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM crm_contact
  UNION ALL SELECT 'billing_customer', 'id', count(*), count(id), count(DISTINCT id) FROM billing_customer
  UNION ALL SELECT 'billing_customer', 'email', count(*), count(email), count(DISTINCT email) FROM billing_customer
  UNION ALL SELECT 'billing_customer', 'created', count(*), count(created), count(DISTINCT created) FROM billing_customer
  UNION ALL SELECT 'billing_customer', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM billing_customer
  UNION ALL SELECT 'billing_subscription_history', 'id', count(*), count(id), count(DISTINCT id) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'status', count(*), count(status), count(DISTINCT status) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'billing', count(*), count(billing), count(DISTINCT billing) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'is_current', count(*), count(is_current), count(DISTINCT is_current) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'valid_from', count(*), count(valid_from), count(DISTINCT valid_from) FROM billing_subscription_history
  UNION ALL SELECT 'billing_subscription_history', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM billing_subscription_history
  UNION ALL SELECT 'billing_invoice', 'id', count(*), count(id), count(DISTINCT id) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'subscription_id', count(*), count(subscription_id), count(DISTINCT subscription_id) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'status', count(*), count(status), count(DISTINCT status) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'total', count(*), count(total), count(DISTINCT total) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'currency', count(*), count(currency), count(DISTINCT currency) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'created', count(*), count(created), count(DISTINCT created) FROM billing_invoice
  UNION ALL SELECT 'billing_invoice', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM billing_invoice
  UNION ALL SELECT 'billing_charge', 'id', count(*), count(id), count(DISTINCT id) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'invoice_id', count(*), count(invoice_id), count(DISTINCT invoice_id) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'amount', count(*), count(amount), count(DISTINCT amount) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'status', count(*), count(status), count(DISTINCT status) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'created', count(*), count(created), count(DISTINCT created) FROM billing_charge
  UNION ALL SELECT 'billing_charge', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM billing_charge
  UNION ALL SELECT 'billing_refund', 'id', count(*), count(id), count(DISTINCT id) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'charge_id', count(*), count(charge_id), count(DISTINCT charge_id) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'amount', count(*), count(amount), count(DISTINCT amount) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'status', count(*), count(status), count(DISTINCT status) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'reason', count(*), count(reason), count(DISTINCT reason) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'created', count(*), count(created), count(DISTINCT created) FROM billing_refund
  UNION ALL SELECT 'billing_refund', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM billing_refund
  UNION ALL SELECT 'marketing_contact', 'id', count(*), count(id), count(DISTINCT id) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_email', count(*), count(property_email), count(DISTINCT property_email) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_firstname', count(*), count(property_firstname), count(DISTINCT property_firstname) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_lastname', count(*), count(property_lastname), count(DISTINCT property_lastname) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_tk_seed_id', count(*), count(property_tk_seed_id), count(DISTINCT property_tk_seed_id) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_tk_current_sequence', count(*), count(property_tk_current_sequence), count(DISTINCT property_tk_current_sequence) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_hs_lead_status', count(*), count(property_hs_lead_status), count(DISTINCT property_hs_lead_status) FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'synced_at', count(*), count(synced_at), count(DISTINCT synced_at) FROM marketing_contact)
SELECT t AS table_name, c AS column_name, CAST(r AS BIGINT) AS row_count, CAST(r - nn AS BIGINT) AS null_count,
       CAST(d AS BIGINT) AS distinct_count
FROM s
