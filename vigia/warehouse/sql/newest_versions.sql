-- The newest version of each ticket in the feed.
SELECT * FROM incident_feed QUALIFY row_number() OVER (PARTITION BY numero ORDER BY seq DESC) = 1
