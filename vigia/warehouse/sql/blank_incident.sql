-- One incident of nulls, by which every rule can be listed even for an empty input.
SELECT incidents.* FROM (SELECT 1) LEFT JOIN incidents ON false
