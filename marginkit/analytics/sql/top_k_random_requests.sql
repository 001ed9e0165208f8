SELECT CAST(row_number() OVER (ORDER BY md5('4242:audit:' || ai_request_id), ai_request_id) AS INT)
           AS sample_rank,
       *
FROM (SELECT DISTINCT * FROM ai_request)
QUALIFY sample_rank <= 500
