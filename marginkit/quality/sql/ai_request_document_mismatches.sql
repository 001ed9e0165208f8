WITH pairs AS (
    SELECT ai_request_id, document_metadata_id, r.user_account_id AS requester_id,
           d.user_account_id AS owner_id, request_time, created_date AS document_created
    FROM ai_request r
    JOIN document_metadata d USING (document_metadata_id)
)
SELECT 'ai_request_user_document_owner_mismatch' AS check_name, *
FROM pairs WHERE requester_id != owner_id
UNION
SELECT 'ai_request_before_document_created', * FROM pairs WHERE request_time < document_created
