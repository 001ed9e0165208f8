WITH RECURSIVE contacts AS (
    SELECT user_account_id AS id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM user_account
    UNION ALL
    SELECT user_account_id, 'telephone', regexp_replace(telephone, '[^0-9]', '', 'g')
    FROM user_account
), links AS (
    SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact != ''
), reachable(user_account_id, id) AS (
    SELECT user_account_id, user_account_id FROM user_account
    UNION
    SELECT user_account_id, other FROM reachable JOIN links USING (id)
)
SELECT user_account_id, min(id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
