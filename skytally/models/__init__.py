"""Statistical models. Flights are pre-aggregated into weighted rows before fitting."""
