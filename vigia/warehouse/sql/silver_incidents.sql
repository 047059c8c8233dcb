SELECT * EXCLUDE (dt_carga) FROM silver_rules(incidents)
