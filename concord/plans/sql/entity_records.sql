-- Records of the mapped entities, each distinct row once.
SELECT 'Customer' AS entity, 'salesforce' AS system, id AS record_id, email, NULL AS status,
       CAST(json_object('account_id', account_id, 'first_name', first_name, 'last_name', last_name,
                        'lifecycle_status_note', description) AS VARCHAR) AS extras_json
FROM (SELECT DISTINCT * FROM crm_contact)
UNION ALL SELECT 'Customer', 'stripe', id, email, NULL, '{}' FROM (SELECT DISTINCT * FROM billing_customer)
UNION ALL
SELECT 'Customer', 'hubspot', CAST(id AS VARCHAR), property_email, NULL,
       CAST(json_object('current_sequence', property_tk_current_sequence, 'first_name', property_firstname,
                        'last_name', property_lastname, 'seed_id', property_tk_seed_id) AS VARCHAR)
FROM (SELECT DISTINCT * FROM marketing_contact)
UNION ALL
SELECT 'Account', 'salesforce', id, NULL, NULL,
       CAST(json_object('lifecycle_status_note', description, 'name', name) AS VARCHAR)
FROM (SELECT DISTINCT * FROM crm_account)
UNION ALL
SELECT 'Subscription', 'stripe', id, NULL, status, CAST(json_object('customer_id', customer_id) AS VARCHAR)
FROM (SELECT DISTINCT * FROM billing_subscription_history) WHERE is_current
UNION ALL
SELECT 'Invoice', 'stripe', id, NULL, status,
       CAST(json_object('amount', total, 'customer_id', customer_id, 'subscription_id', subscription_id) AS VARCHAR)
FROM (SELECT DISTINCT * FROM billing_invoice)
UNION ALL
SELECT 'Charge', 'stripe', id, NULL, NULL, CAST(json_object('customer_id', customer_id) AS VARCHAR)
FROM (SELECT DISTINCT * FROM billing_charge)
UNION ALL
SELECT 'Refund', 'stripe', id, NULL, status, CAST(json_object('charge_id', charge_id) AS VARCHAR)
FROM (SELECT DISTINCT * FROM billing_refund)
