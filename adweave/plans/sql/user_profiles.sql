SELECT user_id, geo_location, user_age, user_gender, user_interests, current_timestamp AS updated_ts
FROM enriched
