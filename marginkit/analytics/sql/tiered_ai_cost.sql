-- uses: costed_requests
WITH sized AS (
    SELECT *, CASE WHEN context_length <= 1000 THEN 'small'
                   WHEN context_length <= 10000 THEN 'medium' ELSE 'large' END AS size_tier
    FROM costed_requests
), tiers(size_tier, flat_cost) AS (VALUES ('small', 0.01), ('medium', 0.03), ('large', 0.08))
SELECT month_ref, size_tier, count(*) AS requests,
       CAST(sum(flat_cost) AS DECIMAL(20, 5)) AS tiered_cost,
       CAST(sum(cost) AS DECIMAL(20, 5)) AS linear_cost,
       CAST(sum(flat_cost - cost) AS DECIMAL(20, 5)) AS cost_difference
FROM sized
JOIN tiers USING (size_tier)
GROUP BY month_ref, size_tier
