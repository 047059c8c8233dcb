SELECT produto AS rotulo, sum(kpi_violado)::DOUBLE AS valor,
       (row_number() OVER (ORDER BY sum(kpi_violado) DESC, produto))::INT AS posicao
FROM silver_incidents
GROUP BY produto
QUALIFY posicao <= 15
