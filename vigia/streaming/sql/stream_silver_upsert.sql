SELECT * EXCLUDE (atualizado_em, extraido_em) FROM silver_rules(newest_versions)
