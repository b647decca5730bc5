WITH loads AS (
    SELECT DISTINCT *, struct_pack(
        tower_id, latitude, longitude, antenna_height_m, spectrum_band, transmit_power_dbm, azimuth_deg, tilt_deg,
        market_id, site_type, status, commissioned_date
    ) AS state
    FROM network_inventory
),
compared AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY sector_id ORDER BY ingested_at) AS is_new FROM loads
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sector_id ORDER BY ingested_at) AS version_no FROM compared
),
versions AS (
    SELECT sector_id, version_no, state, min(ingested_at) AS valid_from, count(*) AS times_loaded
    FROM numbered GROUP BY ALL
)
SELECT sector_id, version_no, state.*, valid_from,
       lead(valid_from) OVER (PARTITION BY sector_id ORDER BY version_no) AS valid_to, times_loaded
FROM versions
