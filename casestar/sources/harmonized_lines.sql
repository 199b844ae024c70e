-- Report lines bound to named, typed columns by their file's header layout.
-- Reads report_rows and report_files; yields one row per line of a file whose
-- cleaned header matches one of the five layouts.
WITH files AS (
    SELECT file_id,
           arg_min(file_name, landed_at) AS file_name,
           arg_min(header, landed_at) AS raw_header
    FROM report_files
    GROUP BY file_id
), catalog AS (
    SELECT file_id,
           CAST(try_strptime(substr(file_name, 1, 10), '%m-%d-%Y') AS DATE) AS report_date,
           regexp_replace(regexp_replace(raw_header, '^\x{FEFF}', ''), '\r$', '') AS header
    FROM files
), layouts AS (
    SELECT file_id, report_date,
           CASE header
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered' THEN 'L1'
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude' THEN 'L3'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key' THEN 'L2'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 'L4'
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio' THEN 'L5'
           END AS layout
    FROM catalog
), raw AS (
    SELECT r.file_id, r.line_no, l.report_date, l.layout,
           CASE WHEN l.layout IN ('L2', 'L4', 'L5') THEN r.c1 END AS fips,
           CASE WHEN l.layout IN ('L2', 'L4', 'L5') THEN r.c2 END AS admin2,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c1 ELSE r.c3 END AS province_state,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c2 ELSE r.c4 END AS country_region,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c3 ELSE r.c5 END AS last_update,
           CASE WHEN l.layout = 'L3' THEN r.c7 WHEN l.layout = 'L1' THEN NULL ELSE r.c6 END AS lat_text,
           CASE WHEN l.layout = 'L3' THEN r.c8 WHEN l.layout = 'L1' THEN NULL ELSE r.c7 END AS long_text,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c4 ELSE r.c8 END AS confirmed_text,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c5 ELSE r.c9 END AS deaths_text,
           CASE WHEN l.layout IN ('L1', 'L3') THEN r.c6 ELSE r.c10 END AS recovered_text,
           CASE WHEN l.layout IN ('L2', 'L4', 'L5') THEN r.c11 END AS active_text,
           CASE WHEN l.layout IN ('L2', 'L4', 'L5') THEN r.c12 END AS source_key,
           CASE WHEN l.layout IN ('L4', 'L5') THEN r.c13 END AS rate_text,
           CASE WHEN l.layout IN ('L4', 'L5') THEN r.c14 END AS ratio_text
    FROM report_rows r
    JOIN layouts l ON r.file_id = l.file_id
    WHERE l.layout IS NOT NULL
)
SELECT file_id, line_no, report_date, fips, admin2, province_state, country_region, last_update,
       TRY_CAST(NULLIF(trim(lat_text, ' '), '') AS DOUBLE) AS latitude,
       TRY_CAST(NULLIF(trim(long_text, ' '), '') AS DOUBLE) AS longitude,
       CASE WHEN regexp_full_match(trim(confirmed_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(confirmed_text, ' ') AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(confirmed_text, ' ') AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(confirmed_text, ' ') AS DECIMAL(38, 10)) AS BIGINT) END AS confirmed,
       CASE WHEN regexp_full_match(trim(deaths_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(deaths_text, ' ') AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(deaths_text, ' ') AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(deaths_text, ' ') AS DECIMAL(38, 10)) AS BIGINT) END AS deaths,
       CASE WHEN regexp_full_match(trim(recovered_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(recovered_text, ' ') AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(recovered_text, ' ') AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(recovered_text, ' ') AS DECIMAL(38, 10)) AS BIGINT) END AS recovered,
       CASE WHEN regexp_full_match(trim(active_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(active_text, ' ') AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(active_text, ' ') AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(active_text, ' ') AS DECIMAL(38, 10)) AS BIGINT) END AS active,
       source_key,
       TRY_CAST(NULLIF(trim(rate_text, ' '), '') AS DOUBLE) AS incidence_rate,
       TRY_CAST(NULLIF(trim(ratio_text, ' '), '') AS DOUBLE) AS source_fatality_ratio
FROM raw
