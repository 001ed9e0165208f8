-- uses: column_profile
-- A restore loses nothing, so the restored tables have the profile of the raw ones.
FROM column_profile
