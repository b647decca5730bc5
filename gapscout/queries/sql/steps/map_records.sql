-- Each map record once, and whether its outline is a usable polygon.
SELECT DISTINCT ON (geo_id) *,
       coalesce(len(outline) >= 3 AND len(outline) = len(
           list_filter(outline, lambda v: abs(v.latitude) <= 90 AND abs(v.longitude) <= 180)
       ), false) AS is_polygon
FROM geo_layers
