-- uses: costed_requests
WITH labelled AS (
    SELECT r.*, coalesce(document_type, 'unknown') AS document_type,
           coalesce(tone, 'unknown') AS tone
    FROM costed_requests r
    LEFT JOIN document_metadata USING (document_metadata_id)
    LEFT JOIN document_setting USING (document_setting_id)
)
SELECT ['type_tone', 'type', 'tone', 'all'][grouping(document_type, tone) + 1] AS grain,
       document_type, tone, count(*) AS requests, count(DISTINCT user_account_id) AS users,
       count(DISTINCT document_metadata_id) AS documents,
       CAST(sum(cost) AS DECIMAL(20, 5)) AS ai_cost
FROM labelled
GROUP BY CUBE (document_type, tone)
HAVING count(*) > 0
