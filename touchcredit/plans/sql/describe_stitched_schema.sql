-- describe_stitched_schema: the stitched table's columns in order.
SELECT * FROM (VALUES
    (1, 'stitched_user_key', 'string', true),
    (2, 'event_timestamp', 'timestamp_ntz', true),
    (3, 'source', 'string', true),
    (4, 'medium', 'string', true),
    (5, 'event_name', 'string', true),
    (6, 'gclid', 'string', true),
    (7, 'fbclid', 'string', true),
    (8, 'quote_id', 'string', true),
    (9, 'order_id', 'string', true),
    (10, 'backend_status', 'string', true),
    (11, 'revenue', 'double', true),
    (12, 'match_quality', 'string', false)
) t(position, column_name, data_type, nullable)
