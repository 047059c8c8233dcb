SELECT numero, prio, limite_h, turno, fator, horas FROM dashboard_rows
