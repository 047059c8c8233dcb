-- Score and outcome of the eligible incidents.
SELECT numero, p, kpi_violado AS y FROM silver_incidents JOIN valid_scores USING (numero) WHERE entrou_kpi = 'SIM'
