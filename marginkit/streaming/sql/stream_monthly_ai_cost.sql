-- uses: monthly_ai_cost_by_user
-- Whatever the batches, the stream ends at the batch view.
FROM monthly_ai_cost_by_user
