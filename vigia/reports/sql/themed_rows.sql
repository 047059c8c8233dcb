-- The incidents that have a theme.
SELECT d.*, tema FROM dashboard_rows d JOIN current_rows(theme_labels) USING (numero) WHERE tema IS NOT NULL
