SELECT c.ad_impression_id AS click_id, c.user_account_id, c.impression_date AS click_time,
       i.ad_impression_id AS impression_id, i.impression_date AS impression_time
FROM ad_impression c
LEFT JOIN (FROM ad_impression WHERE event_type = 'impression') i
  ON i.user_account_id = c.user_account_id
 AND i.impression_date BETWEEN c.impression_date - INTERVAL 10 MINUTE AND c.impression_date
WHERE c.event_type = 'click' AND c.user_account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY click_id
                           ORDER BY impression_time DESC, impression_id DESC) = 1
