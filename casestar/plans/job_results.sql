-- What the table-writing jobs leave behind, stated over the core views.
-- name: clean_daily_reports
SELECT * FROM clean;
-- name: build_case_star
SELECT * FROM fact_cases;
-- name: write_reports_partitioned
SELECT * FROM clean;
-- name: stage_backfill_date
SELECT * FROM clean WHERE report_date = DATE '2020-11-09';
-- name: staging_from_export
SELECT * FROM clean;
-- name: null_key_counts
SELECT 'fact_cases' AS table_name, 'combined_key' AS column_name,
       CAST(count(*) FILTER (WHERE combined_key IS NULL) AS BIGINT) AS null_keys FROM fact_cases
UNION ALL
SELECT 'dim_location', 'combined_key', CAST(count(*) FILTER (WHERE combined_key IS NULL) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'dim_date', 'datekey', CAST(count(*) FILTER (WHERE datekey IS NULL) AS BIGINT) FROM dim_date;
-- name: merge_dim_location
SELECT * FROM dim_location;
-- name: clean_reports_compat
SELECT * FROM compat_staging;
-- name: quarantine_bad_rows
WITH cat AS (
    SELECT file_id,
           CASE regexp_replace(regexp_replace(arg_min(header, landed_at), '^\x{FEFF}', ''), '\r$', '')
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered' THEN 'L1'
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude' THEN 'L3'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key' THEN 'L2'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 'L4'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio' THEN 'L5'
           END AS layout
    FROM report_files GROUP BY file_id
), f AS (
    SELECT r.file_id, r.line_no, c.layout,
           CASE WHEN c.layout IN ('L1', 'L3') THEN r.c2 ELSE r.c4 END AS country,
           trim(CASE WHEN c.layout IN ('L1', 'L3') THEN r.c3 ELSE r.c5 END, ' ') AS upd,
           [CASE WHEN c.layout IN ('L1', 'L3') THEN r.c4 ELSE r.c8 END,
            CASE WHEN c.layout IN ('L1', 'L3') THEN r.c5 ELSE r.c9 END,
            CASE WHEN c.layout IN ('L1', 'L3') THEN r.c6 ELSE r.c10 END,
            CASE WHEN c.layout IN ('L1', 'L3') THEN NULL ELSE r.c11 END] AS counts
    FROM report_rows r LEFT JOIN cat c ON r.file_id = c.file_id
), judged AS (
    SELECT file_id, line_no,
           CASE WHEN layout IS NULL THEN 'unknown_layout'
                WHEN country IS NULL OR trim(country, ' ') = '' THEN 'no_country'
                WHEN len(list_filter(counts, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''
                         AND NOT (regexp_full_match(trim(x, ' '), '[+-]?[0-9]+(\.0+)?')
                                  AND TRY_CAST(split_part(trim(x, ' '), '.', 1) AS BIGINT) IS NOT NULL))) > 0 THEN 'bad_count'
                WHEN upd IS NULL OR upd = '' THEN 'no_update_time'
                WHEN coalesce(
                    CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(upd, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(upd, '%Y-%m-%dT%H:%M:%S') END,
                    CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(upd, '%Y-%m-%d %H:%M') END,
                    CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2}') THEN try_strptime(upd, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(upd, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(upd, '%m/%d/%Y %H:%M:%S') END,
                    CASE WHEN regexp_full_match(upd, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(upd, '%m/%d/%Y %H:%M') END,
                    CASE WHEN regexp_full_match(upd, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}') THEN try_strptime(upd, '%m/%d/%y %H:%M') END
                ) IS NULL THEN 'bad_update_time'
           END AS reason
    FROM f
)
SELECT file_id, line_no, reason FROM judged WHERE reason IS NOT NULL;
