SELECT DISTINCT seq, numero, status, atualizado_em,
    floor((epoch_us(extraido_em) - epoch_us(atualizado_em)) / 1e6)::BIGINT AS atraso_s, atraso_s > 3600 AS atrasado
FROM incident_feed
