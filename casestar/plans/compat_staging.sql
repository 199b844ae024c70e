-- The original cleaning chain's rows, line for line.  Reads the view `harmonized`
-- and the table report_files.
SELECT h.file_id, h.line_no,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       h.province_state AS state, h.ctry AS country, d AS date, h.latitude, h.longitude,
       h.confirmed, h.deaths, h.recovered, h.active,
       CASE WHEN h.layout = 'L4' THEN h.incidence_rate ELSE 0.0 END AS incidence_rate,
       CAST(h.deaths AS DOUBLE) / NULLIF(CAST(h.confirmed AS DOUBLE), 0) * 100 AS case_fatality_ratio,
       trim(concat_ws(', ', trim(h.province_state, ' '), trim(h.ctry, ' ')), ' ') AS combined_key
FROM (SELECT x.*,
             CASE WHEN contains(x.country_region, 'China') THEN 'China'
                  WHEN contains(x.country_region, 'Republic of Korea') THEN 'Korea, South'
                  WHEN contains(x.country_region, 'Cote d''Ivoir') THEN 'Cote d Ivoir'
                  WHEN contains(x.country_region, 'Taiwan*') THEN 'Taiwan'
                  ELSE x.country_region END AS ctry,
             split_part(x.last_update, ' ', 1) AS token,
             CASE WHEN regexp_full_match(split_part(x.last_update, ' ', 1), '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(split_part(x.last_update, ' ', 1), '%Y-%m-%d') AS DATE) END AS d
      FROM (SELECT hh.*, l.layout FROM harmonized hh JOIN (
                SELECT file_id,
                       CASE regexp_replace(regexp_replace(arg_min(header, landed_at), '^\x{FEFF}', ''), '\r$', '')
                           WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 'L4'
                       END AS layout
                FROM report_files GROUP BY file_id) l ON hh.file_id = l.file_id) x) h
WHERE length(h.token) = 10;
