SELECT faixa, count(*) AS n, 100 * avg((predicted_range = real_range)::INT) AS pct_certa,
    100 * avg((abs(predicted_range - real_range) = 1)::INT) AS pct_errou_1,
    100 * avg((abs(predicted_range - real_range) > 1)::INT) AS pct_errou_2,
    100 * avg((predicted_range < real_range)::INT) AS pct_subestimado,
    median(real_h) AS mediana_real_h, median(previsto_h) AS mediana_prevista_h,
    median(abs(previsto_h - real_h)) AS erro_mediano_h
FROM (SELECT *, unnest([-1, real_range])::INT AS faixa FROM predicted_duration_pairs)
GROUP BY faixa
