SELECT tabela, numero, seq, probabilidade, duracao_prevista, tema, regime, versoes
FROM (
    SELECT 'risk_log' AS tabela, * FROM current_rows(risk_log)
    UNION ALL BY NAME SELECT 'duration_log' AS tabela, * FROM current_rows(duration_log)
    UNION ALL BY NAME SELECT 'theme_labels' AS tabela, * FROM current_rows(theme_labels)
    UNION ALL BY NAME SELECT 'regime_labels' AS tabela, * FROM current_rows(regime_labels)
)
