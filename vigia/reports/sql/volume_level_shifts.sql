WITH counts AS (SELECT aberto::DATE AS opened_on, count(*) AS n FROM incidents WHERE aberto IS NOT NULL GROUP BY 1),
borders AS (
    SELECT unnest(generate_series(min(opened_on) + 1, max(opened_on), INTERVAL 1 DAY))::DATE AS data,
        min(opened_on) AS first_day, max(opened_on) AS last_day
    FROM counts),
sides AS (
    SELECT data, least(data - first_day, 28) AS days_before, least(last_day - data + 1, 28) AS days_after,
        (SELECT coalesce(sum(n), 0) FROM counts WHERE opened_on BETWEEN data - 28 AND data - 1) AS earlier,
        (SELECT coalesce(sum(n), 0) FROM counts WHERE opened_on BETWEEN data AND data + 27) AS later
    FROM borders),
steps AS (
    SELECT *, earlier / days_before AS media_antes, later / days_after AS media_depois,
        (later * days_before - earlier * days_after) ** 2 / (days_before * days_after * (days_before + days_after)) AS step
    FROM sides)
SELECT data, media_antes, media_depois, 100 * (media_depois - media_antes) / nullif(media_antes, 0) AS variacao_pct
FROM steps own
WHERE greatest(media_antes, media_depois) >= 1.5 * least(media_antes, media_depois)
  AND step > 25 * (earlier + later) / (days_before + days_after) AND least(days_before, days_after) >= 3
  AND NOT EXISTS (SELECT 1 FROM steps rival WHERE abs(rival.data - own.data) <= 28
                  AND (rival.step > own.step OR (rival.step = own.step AND rival.data < own.data)))
