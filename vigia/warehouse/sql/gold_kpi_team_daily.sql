SELECT * FROM team_day_totals(incidents)
