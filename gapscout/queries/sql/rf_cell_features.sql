SELECT * EXCLUDE (kpi_group) FROM $radio_kpis(lookback_samples)
