-- uses: schema_cells
WITH enums(column_name, allowed) AS (
    VALUES ('billing_interval', ['monthly', 'yearly']),
           ('plan_status', ['active', 'canceled', 'past_due']),
           ('payment_status', ['succeeded', 'failed', 'pending']),
           ('request_type', ['feedback', 'suggestion', 'rewrite']),
           ('event_type', ['impression', 'click']),
           ('document_type',
            ['general', 'social_media_post', 'creative_writing', 'article', 'report', 'email']),
           ('tone', ['formal', 'informal', 'neutral', 'friendly', 'professional'])
), widths(column_name, width) AS (
    VALUES ('currency_code', 3), ('telephone', 20), ('username', 50), ('email', 50),
           ('plan_name', 50), ('feature_name', 50), ('target_audience', 50), ('password_hash', 255)
)
SELECT table_name, row_key, column_name, 'enum' AS rule_name, cell AS bad_value
FROM schema_cells JOIN enums USING (column_name)
WHERE NOT list_contains(allowed, cell)
UNION
SELECT table_name, row_key, column_name, 'width', cell
FROM schema_cells JOIN widths USING (column_name)
WHERE length(cell) > width
