"""Domain constants and service-level targets for the operations centre."""

from datetime import date

# Default as-of date for dashboards. Every report takes it as a parameter.
REFERENCE_DAY = date(2025, 12, 9)

# Incident volume before this date is too sparse to represent current operations.
SERIES_START = date(2025, 1, 1)

# The standard priority labels, most urgent first, with their deadline (OLA limit) in hours.
DEADLINE_HOURS = {
    "1 - Crítica": 4,
    "2 - Alta": 4,
    "3 - Média": 12,
    "4 - Baixa": 24,
    "5 - Muito Baixa": 96,
}
PRIORITIES = tuple(DEADLINE_HOURS)
HIGH_PRIORITY = "2 - Alta"
MEDIUM_PRIORITY = "3 - Média"
SHORT_PRIORITIES = ("P1", "P2", "P3", "P4", "P5")

SELF_CLOSED = "Sem Intervenção"
AUTO_CLOSED = "Encerrado Automaticamente"
CLOSED_STATUSES = ("Encerrado", AUTO_CLOSED)
STATUSES = ("Aguardando Problema", *CLOSED_STATUSES, SELF_CLOSED)

# Shifts in chronological order, starting at midnight.
SHIFTS = ("Madrugada", "Manhã", "Tarde", "Noite")
SHIFT_HOURS = 6

# Forecast horizon labels mapped to their lead time in days.
HORIZONS = {"D+1": 1, "D+7": 7}

COMPLIANCE_TARGET_PCT = 95
MTTR_TARGET_HOURS = 48

# Tickets open longer than this are treated as abandoned and excluded from resolution-time metrics.
MAX_RESOLUTION_HOURS = 720

# Time windows for classifying incidents on the same asset as one alert storm, a recurrence after a fix, or a repeat.
STORM_GAP_MINUTES = 30
RECURRENCE_HOURS = 24
REPEAT_HOURS = 168

SEED = 42
