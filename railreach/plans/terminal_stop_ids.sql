-- Stop ids that stand for the terminal: realtime stop ids containing 'Central Union Terminal' literally
-- (case-sensitive), or stops whose name equals it ignoring case and outer blanks.
WITH by_id AS (
    SELECT DISTINCT stop_id FROM stop_updates_flatten WHERE contains(stop_id, 'Central Union Terminal')
),
by_name AS (
    SELECT DISTINCT stop_id FROM stops WHERE lower(trim(stop_name)) = 'central union terminal'
)
SELECT
    coalesce(i.stop_id, n.stop_id) AS stop_id,
    i.stop_id IS NOT NULL AS by_id,
    n.stop_id IS NOT NULL AS by_name
FROM by_id i
FULL OUTER JOIN by_name n ON i.stop_id = n.stop_id
