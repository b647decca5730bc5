-- Every record of the exports with its typed fields and its first error.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda token: CASE WHEN token LIKE '"%"' THEN replace(token[2:-2], '""', '"') ELSE token END
    ) AS fields
    FROM inventory_lines WHERE line_text <> ''
),
named AS (
    SELECT line.file_name, line.line_no, line.export_date, line.line_text AS record,
           CASE WHEN len(line.fields) = len(header.fields)
                THEN map(header.fields, list_transform(line.fields, lambda text: nullif(text, ''))) END AS field
    FROM split line LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1
),
examined AS (
    SELECT *,
           list_filter(['tower_id', 'sector_id', 'latitude', 'longitude'], lambda name: field[name] IS NULL) AS missing,
           list_filter(
               ['latitude', 'longitude', 'antenna_height_m', 'transmit_power_dbm', 'azimuth_deg', 'tilt_deg'],
               lambda name: NOT regexp_full_match(field[name], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           ) AS unreadable,
           try_cast(field['latitude'] AS DOUBLE) AS latitude,
           try_cast(field['longitude'] AS DOUBLE) AS longitude,
           CASE WHEN regexp_full_match(field['commissioned_date'], '\d{4}-\d\d-\d\d')
                THEN try_cast(field['commissioned_date'] AS DATE) END AS commissioned_date
    FROM named
)
SELECT file_name, line_no, export_date, record,
       field['tower_id'] AS tower_id, field['sector_id'] AS sector_id, latitude, longitude,
       try_cast(field['antenna_height_m'] AS DOUBLE) AS antenna_height_m,
       nullif(regexp_extract(field['spectrum_band'], '\A\s*(700|850|1700|1900|2100|2500|3500|mmWave)\s*\z', 1), '')
           AS spectrum_band,
       try_cast(field['transmit_power_dbm'] AS DOUBLE) AS transmit_power_dbm,
       try_cast(field['azimuth_deg'] AS DOUBLE) AS azimuth_deg,
       try_cast(field['tilt_deg'] AS DOUBLE) AS tilt_deg,
       field['market_id'] AS market_id, field['site_type'] AS site_type, field['status'] AS status, commissioned_date,
       CASE WHEN field IS NULL THEN 'malformed line'
            WHEN len(missing) > 0 THEN 'Missing required fields: [''' || array_to_string(missing, ''', ''') || ''']'
            WHEN list_has_any(unreadable, ['latitude', 'longitude']) THEN 'invalid lat/lon'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN concat_ws('; ',
                CASE WHEN abs(latitude) > 90 THEN 'latitude ' || latitude || ' out of range' END,
                CASE WHEN abs(longitude) > 180 THEN 'longitude ' || longitude || ' out of range' END)
            WHEN len(unreadable) > 0 OR (field['commissioned_date'] IS NOT NULL AND commissioned_date IS NULL)
                THEN 'invalid value'
       END AS error
FROM examined
