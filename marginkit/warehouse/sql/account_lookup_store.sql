SELECT user_account_id, username,
       (SELECT count(*) FROM user_subscription WHERE user_account_id = a.user_account_id)
           AS subscriptions,
       (SELECT count(*) FROM document_metadata WHERE user_account_id = a.user_account_id)
           AS documents,
       (SELECT count(DISTINCT ai_request_id) FROM ai_request
        WHERE user_account_id = a.user_account_id) AS ai_requests,
       (SELECT count(DISTINCT ad_impression_id) FROM ad_impression
        WHERE user_account_id = a.user_account_id) AS ad_events,
       (SELECT subscription_id FROM user_subscription
        WHERE user_account_id = a.user_account_id AND plan_status = 'active'
          AND plan_start_date <= '2025-06-20' AND plan_end_date > '2025-06-20'
        ORDER BY plan_start_date DESC, subscription_id DESC LIMIT 1) AS current_subscription_id,
       (SELECT min(s.next_renewal) FROM user_subscription s
        WHERE user_account_id = a.user_account_id AND plan_status = 'active'
          AND s.next_renewal >= '2025-06-20') AS next_renewal,
       (SELECT document_metadata_id FROM document_metadata
        WHERE user_account_id = a.user_account_id
        ORDER BY last_modified_date DESC, document_metadata_id DESC LIMIT 1) AS last_document_id
FROM user_account a
