SELECT * REPLACE (coalesce(feature_used, 'Unspecified') AS feature_used) FROM usage_events
