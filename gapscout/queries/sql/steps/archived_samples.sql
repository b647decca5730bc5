-- The archive's samples that name a sector and a cell, with impossible readings blanked.
SELECT * REPLACE (
    CASE WHEN rsrp_dbm BETWEEN -140 AND -44 THEN rsrp_dbm END AS rsrp_dbm,
    CASE WHEN sinr_db BETWEEN -20 AND 30 THEN sinr_db END AS sinr_db,
    CASE WHEN cqi BETWEEN 0 AND 15 THEN cqi END AS cqi
)
FROM rf_samples WHERE sector_id IS NOT NULL AND h3_index IS NOT NULL
