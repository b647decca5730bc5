SELECT kpi_group.*, * EXCLUDE (kpi_group) FROM $radio_kpis(streamed_window_samples)
