-- The ten best commute options per valid request: best-commute rows ranked below 10.
SELECT * FROM best_commute WHERE rank < 10
