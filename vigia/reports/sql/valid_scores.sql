-- The current risk score of each ticket, where it is a probability.
-- Parquet statistics ignore NaN, so a range test alone may be optimised away and let it through.
SELECT numero, probabilidade AS p FROM current_rows(risk_log)
WHERE isfinite(probabilidade) AND probabilidade BETWEEN 0 AND 1
