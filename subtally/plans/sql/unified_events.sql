FROM {{clean_feed_b}}
UNION ALL BY NAME
FROM {{clean_feed_a}}
