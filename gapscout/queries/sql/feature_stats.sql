SELECT feature_date, feature_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM $monitored_values GROUP BY ALL
