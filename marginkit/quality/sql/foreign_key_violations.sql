-- uses: schema_cells
WITH parents(column_name, parent) AS (
    VALUES ('plan_id', 'service_plan'), ('feature_id', 'feature'),
           ('user_account_id', 'user_account'), ('plan_price_id', 'plan_price'),
           ('subscription_id', 'user_subscription'), ('document_setting_id', 'document_setting'),
           ('document_metadata_id', 'document_metadata')
), ids AS (FROM schema_cells JOIN parents USING (column_name) WHERE cell IS NOT NULL)
SELECT DISTINCT table_name, row_key, column_name, CAST(cell AS BIGINT) AS missing_id
FROM ids
ANTI JOIN (FROM ids WHERE table_name = parent) known USING (column_name, cell)
