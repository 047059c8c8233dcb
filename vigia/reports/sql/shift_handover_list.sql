SELECT o.* EXCLUDE (grupo_designado), 100 * p AS risco_pct,
    CASE WHEN isfinite(duracao_prevista) THEN greatest(0, duracao_prevista / 3600 - idade_h) END AS restante_h,
    row_number() OVER (PARTITION BY data, turno ORDER BY prazo_pct DESC NULLS LAST, p DESC NULLS LAST, numero)
        AS posicao
FROM open_at_shift_end o LEFT JOIN valid_scores USING (numero) LEFT JOIN current_rows(duration_log) USING (numero)
