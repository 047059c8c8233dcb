SELECT * FROM team_day_totals(incident_feed_upsert)
