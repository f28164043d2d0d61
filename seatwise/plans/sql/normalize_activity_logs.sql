WITH
-- include: normalized_activity
SELECT * FROM activity
