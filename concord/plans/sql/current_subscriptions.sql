-- Rows of the subscription history flagged current.
SELECT * FROM billing_subscription_history WHERE is_current
