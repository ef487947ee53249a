WITH {{parsed}}, {{good}}
SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year,
    count(*) AS n_reports,
    count(DISTINCT date_trunc('hour', obs_time)) AS n_hours,
    min(obs_time) AS first_obs, max(obs_time) AS last_obs,
    count(DISTINCT CASE WHEN year(obs_date) = file_year THEN date_trunc('hour', obs_time) END)
        / (CASE WHEN (file_year % 4 = 0 AND file_year % 100 <> 0) OR file_year % 400 = 0 THEN 8784 ELSE 8760 END) AS hour_share,
    sum(CASE WHEN year(obs_date) <> file_year THEN 1 ELSE 0 END) AS out_of_year
FROM good GROUP BY file_usaf, file_wban, file_year
