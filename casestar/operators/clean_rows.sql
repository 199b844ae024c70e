-- name: standardized
-- Every harmonized line with cleaned names, the place key and the parsed
-- update time.  Reads the view `harmonized`.
WITH named AS (
    SELECT *,
           NULLIF(trim(admin2, ' '), '') AS a2,
           NULLIF(trim(province_state, ' '), '') AS st,
           NULLIF(trim(country_region, ' '), '') AS c0,
           trim(last_update, ' ') AS lu
    FROM harmonized
), std AS (
    SELECT *,
           CASE WHEN contains(c0, 'China') THEN 'China'
                WHEN contains(c0, 'Republic of Korea') THEN 'Korea, South'
                WHEN contains(c0, 'Cote d''Ivoir') THEN 'Cote d Ivoir'
                WHEN contains(c0, 'Taiwan*') THEN 'Taiwan'
                ELSE c0 END AS ctry,
           coalesce(
               CASE WHEN regexp_full_match(lu, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lu, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(lu, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(lu, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(lu, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(lu, '%Y-%m-%d %H:%M') END,
               CASE WHEN regexp_full_match(lu, '\d{4}-\d{2}-\d{2}') THEN try_strptime(lu, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(lu, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(lu, '%m/%d/%Y %H:%M:%S') END,
               CASE WHEN regexp_full_match(lu, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(lu, '%m/%d/%Y %H:%M') END,
               CASE WHEN regexp_full_match(lu, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}') THEN try_strptime(lu, '%m/%d/%y %H:%M') END
           ) AS update_time
    FROM named
)
SELECT file_id, line_no, report_date, fips, a2 AS admin2, st AS state, ctry AS country, country_region,
       last_update, latitude, longitude, confirmed, deaths, recovered, active, source_key,
       incidence_rate, source_fatality_ratio, update_time,
       concat_ws(', ', a2, st, ctry) AS combined_key
FROM std;
-- name: clean
-- One clean row per place key and report date.  Reads the view `standardized`.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY combined_key, report_date
                              ORDER BY update_time DESC NULLS LAST, file_id DESC, line_no DESC) AS rn
    FROM standardized
    WHERE country IS NOT NULL AND report_date IS NOT NULL
)
SELECT report_date,
       CAST(strftime(report_date, '%Y%m%d') AS INTEGER) AS datekey,
       CAST(year(report_date) AS INTEGER) AS year,
       CAST(month(report_date) AS INTEGER) AS month,
       CAST(day(report_date) AS INTEGER) AS day,
       admin2, state, country, combined_key,
       latitude, longitude, confirmed, deaths, recovered, active, incidence_rate,
       CAST(deaths AS DOUBLE) / NULLIF(CAST(confirmed AS DOUBLE), 0) * 100 AS case_fatality_ratio,
       update_time
FROM ranked
WHERE rn = 1;
