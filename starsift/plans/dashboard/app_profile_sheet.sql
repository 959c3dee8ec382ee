SELECT app_id, title,
       unnest(['genre', 'description', 'installs', 'score', 'ratings', 'app_version',
               'contains_ads']) AS attribute,
       unnest([genre, description, installs, printf('%.6f', score), ratings::VARCHAR, app_version,
               contains_ads::VARCHAR]) AS attribute_value
FROM ($latest_listings) SEMI JOIN tracked_apps USING (app_id)
