-- The incidents that have a regime.
SELECT d.*, regime FROM dashboard_rows d JOIN current_rows(regime_labels) USING (numero) WHERE regime IS NOT NULL
