categorised AS (
    SELECT *,
        CASE WHEN coalesce(ceiling_height_m * 10, 'inf'::DOUBLE) < 152.4 OR coalesce(visibility_m * 10, 'inf'::DOUBLE) < 1609.344 THEN 'LIFR'
             WHEN coalesce(ceiling_height_m * 10, 'inf'::DOUBLE) < 304.8 OR coalesce(visibility_m * 10, 'inf'::DOUBLE) < 4828.032 THEN 'IFR'
             WHEN coalesce(ceiling_height_m * 10, 'inf'::DOUBLE) <= 914.4 OR coalesce(visibility_m * 10, 'inf'::DOUBLE) <= 8046.72 THEN 'MVFR'
             ELSE 'VFR' END AS category
    FROM lenient
)
