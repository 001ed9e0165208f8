-- uses: orphan_and_null_checks, value_and_date_checks, catalog_checks, view_consistency_checks
-- uses: user_has_multiple_subscriptions, overlapping_active_subscriptions_per_user
-- uses: ad_events_for_paid_users, ai_requests_for_free_users
-- uses: payment_subscription_mismatches, ai_request_document_mismatches
WITH mismatches AS (
    SELECT check_name FROM payment_subscription_mismatches
    UNION ALL SELECT check_name FROM ai_request_document_mismatches
), names AS (
    SELECT unnest(['payment_outside_subscription_period', 'payment_currency_mismatch_plan_currency',
                   'ai_request_user_document_owner_mismatch', 'ai_request_before_document_created'])
               AS check_name
)
FROM orphan_and_null_checks
UNION ALL FROM value_and_date_checks
UNION ALL FROM catalog_checks
UNION ALL FROM view_consistency_checks
UNION ALL SELECT check_name, count(m.check_name)
          FROM names LEFT JOIN mismatches m USING (check_name) GROUP BY ALL
UNION ALL SELECT 'user_has_multiple_subscriptions', count(*) FROM user_has_multiple_subscriptions
UNION ALL SELECT 'ad_events_for_paid_users', count(*) FROM ad_events_for_paid_users
UNION ALL SELECT 'ai_requests_for_free_users', count(*) FROM ai_requests_for_free_users
UNION ALL SELECT 'overlapping_active_subscriptions_per_user', count(*)
          FROM overlapping_active_subscriptions_per_user
