-- Results of the roll-ups, series audits and checks, stated in SQL over the
-- core views harmonized, standardized, clean, dim_location, dim_date,
-- fact_cases and daily (new counts per country and day).
-- name: weekly_new_by_country
SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_recovered) AS BIGINT) AS new_recovered,
       CAST(count(*) AS BIGINT) AS days
FROM daily GROUP BY 1, 2;
-- name: top_countries_by_month
SELECT month, CAST(rank AS INTEGER) AS rank, country, new_deaths FROM (
    SELECT month, country, new_deaths,
           row_number() OVER (PARTITION BY month ORDER BY new_deaths DESC, country ASC) AS rank
    FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, country,
                 CAST(sum(new_deaths) AS BIGINT) AS new_deaths
          FROM daily GROUP BY 1, 2)
) WHERE rank <= 5;
-- name: peak_day_by_country
SELECT country,
       arg_max(date, (new_confirmed, -epoch(date))) AS peak_date,
       max(new_confirmed) AS peak_new_confirmed,
       CAST(sum(new_confirmed) AS BIGINT) AS total_new_confirmed
FROM daily GROUP BY country;
-- name: case_fatality_by_country_month
SELECT country, month, new_confirmed, new_deaths,
       CAST(new_deaths AS DOUBLE) / NULLIF(CAST(new_confirmed AS DOUBLE), 0) * 100 AS cfr
FROM (SELECT country, CAST(date_trunc('month', date) AS DATE) AS month,
             CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
             CAST(sum(new_deaths) AS BIGINT) AS new_deaths
      FROM daily GROUP BY 1, 2);
-- name: doubling_time_by_country
SELECT country, date, cum_confirmed,
       CASE WHEN back <> 0 AND back <> cum_confirmed
            THEN 7 * ln(2) / ln(CAST(cum_confirmed AS DOUBLE) / back) END AS doubling_days
FROM (SELECT country, date,
             CAST(sum(new_confirmed) OVER (PARTITION BY country ORDER BY date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_confirmed,
             coalesce(sum(new_confirmed) OVER (PARTITION BY country ORDER BY date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) AS back
      FROM daily);
-- name: country_day_rank
SELECT date, country, new_confirmed,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY new_confirmed DESC) AS INTEGER) AS rank,
       CAST(new_confirmed AS DOUBLE) / NULLIF(CAST(sum(new_confirmed) OVER (PARTITION BY date) AS DOUBLE), 0) AS share
FROM daily;
-- name: continent_rollup
WITH m AS (
    SELECT CAST(date_trunc('month', d.date) AS DATE) AS month, a.continent, d.country,
           d.new_confirmed, d.new_deaths
    FROM daily d LEFT JOIN country_areas a ON a.country_region = d.country
)
SELECT month, 'country' AS level, continent, country,
       CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM m GROUP BY month, continent, country
UNION ALL
SELECT month, 'continent', continent, NULL,
       CAST(sum(new_confirmed) AS BIGINT), CAST(sum(new_deaths) AS BIGINT)
FROM m GROUP BY month, continent
UNION ALL
SELECT month, 'total', NULL, NULL,
       CAST(sum(new_confirmed) AS BIGINT), CAST(sum(new_deaths) AS BIGINT)
FROM m GROUP BY month;
-- name: cumulative_by_continent_day
SELECT continent, date, new_confirmed, new_deaths,
       CAST(sum(new_confirmed) OVER (PARTITION BY continent ORDER BY date) AS BIGINT) AS cum_confirmed,
       CAST(sum(new_deaths) OVER (PARTITION BY continent ORDER BY date) AS BIGINT) AS cum_deaths
FROM (SELECT a.continent, d.date,
             CAST(sum(d.new_confirmed) AS BIGINT) AS new_confirmed,
             CAST(sum(d.new_deaths) AS BIGINT) AS new_deaths
      FROM daily d LEFT JOIN country_areas a ON a.country_region = d.country
      GROUP BY 1, 2);
-- name: weekday_reporting_pattern
SELECT country, weekday_num, weekday, new_confirmed,
       CAST(new_confirmed AS DOUBLE) / NULLIF(CAST(sum(new_confirmed) OVER (PARTITION BY country) AS DOUBLE), 0) AS share
FROM (SELECT country, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_num, strftime(date, '%A') AS weekday,
             CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed
      FROM daily GROUP BY 1, 2, 3);
-- name: country_spike_days
SELECT country, date, new_confirmed, baseline,
       CAST(new_confirmed AS DOUBLE) / NULLIF(baseline, 0) AS ratio
FROM (SELECT country, date, new_confirmed,
             count(new_confirmed) OVER w AS n,
             CAST(median(new_confirmed) OVER w AS DOUBLE) AS baseline
      FROM daily
      WINDOW w AS (PARTITION BY country ORDER BY date
                   RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
WHERE n >= 7 AND new_confirmed > 3 * baseline + 10;
-- name: rolling_7day_by_location
SELECT f.combined_key, d.date,
       CAST(sum(f.new_confirmed) OVER w AS BIGINT) AS sum7_new_confirmed,
       sum(f.new_confirmed) OVER w / 7.0 AS avg7_new_confirmed,
       CAST(sum(f.new_deaths) OVER w AS BIGINT) AS sum7_new_deaths
FROM fact_cases f JOIN dim_date d ON f.datekey = d.datekey
WINDOW w AS (PARTITION BY f.combined_key ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW);
-- name: first_case_date_by_country
SELECT * FROM (
    SELECT country, min(report_date) AS first_report_date,
           min(CASE WHEN confirmed > 0 THEN report_date END) AS first_case_date,
           min(CASE WHEN deaths > 0 THEN report_date END) AS first_death_date
    FROM clean GROUP BY country)
WHERE first_case_date IS NOT NULL;
-- name: incidence_per_100k_by_country
WITH latest AS (
    SELECT combined_key,
           arg_max(confirmed, CASE WHEN confirmed IS NOT NULL THEN report_date END) AS confirmed,
           arg_max(country, report_date) AS country
    FROM clean GROUP BY combined_key
), per AS (
    SELECT country, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(count(confirmed) AS BIGINT) AS places
    FROM latest GROUP BY country
), pop AS (
    SELECT country_region AS country, arg_min(population, uid) AS population
    FROM place_lookup WHERE admin2 IS NULL AND province_state IS NULL GROUP BY country_region
)
SELECT per.country, per.confirmed, per.places, pop.population,
       CAST(per.confirmed AS DOUBLE) / NULLIF(CAST(pop.population AS DOUBLE), 0) * 100000 AS per_100k
FROM per LEFT JOIN pop ON per.country = pop.country;
-- name: downward_revisions
WITH l AS (
    SELECT combined_key, report_date,
           lag(report_date) OVER w AS previous_date,
           confirmed, lag(confirmed) OVER w AS p_confirmed,
           deaths, lag(deaths) OVER w AS p_deaths,
           recovered, lag(recovered) OVER w AS p_recovered
    FROM clean WINDOW w AS (PARTITION BY combined_key ORDER BY report_date)
)
SELECT combined_key, report_date, 'confirmed' AS measure, previous_date, p_confirmed AS previous_value,
       confirmed AS value, p_confirmed - confirmed AS "drop" FROM l WHERE confirmed < p_confirmed
UNION ALL
SELECT combined_key, report_date, 'deaths', previous_date, p_deaths, deaths, p_deaths - deaths FROM l WHERE deaths < p_deaths
UNION ALL
SELECT combined_key, report_date, 'recovered', previous_date, p_recovered, recovered, p_recovered - recovered
FROM l WHERE recovered < p_recovered;
-- name: stale_report_rows
SELECT combined_key, report_date, previous_date, update_time, same_counts FROM (
    SELECT combined_key, report_date, update_time,
           lag(report_date) OVER w AS previous_date,
           lag(update_time) OVER w AS prev_time,
           (confirmed IS NOT DISTINCT FROM lag(confirmed) OVER w)
             AND (deaths IS NOT DISTINCT FROM lag(deaths) OVER w)
             AND (recovered IS NOT DISTINCT FROM lag(recovered) OVER w) AS same_counts
    FROM clean WINDOW w AS (PARTITION BY combined_key ORDER BY report_date))
WHERE update_time = prev_time;
-- name: reporting_gaps
SELECT combined_key, CAST(report_date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(nxt - report_date - 1 AS INTEGER) AS days
FROM (SELECT combined_key, report_date, lead(report_date) OVER (PARTITION BY combined_key ORDER BY report_date) AS nxt
      FROM clean)
WHERE nxt - report_date > 1;
-- name: increments_reconciliation
SELECT combined_key, first_deaths, last_deaths, sum_new_deaths,
       coalesce(first_deaths IS NOT NULL AND last_deaths IS NOT NULL
                AND sum_new_deaths = last_deaths - first_deaths, false) AS balanced
FROM (SELECT combined_key, arg_min({'v': deaths}, datekey).v AS first_deaths,
             arg_max({'v': deaths}, datekey).v AS last_deaths,
             CAST(sum(new_deaths) AS BIGINT) AS sum_new_deaths
      FROM fact_cases GROUP BY combined_key);
-- name: location_versions
WITH located AS (
    SELECT combined_key, report_date, latitude, longitude,
           lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY combined_key ORDER BY report_date)
), starts AS (
    SELECT * FROM located WHERE plat IS NULL OR plat <> latitude OR plon <> longitude
)
SELECT combined_key, report_date AS valid_from,
       CAST(lead(report_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       latitude, longitude, lead(report_date) OVER w IS NULL AS current
FROM starts WINDOW w AS (PARTITION BY combined_key ORDER BY report_date);
-- name: month_end_snapshot
SELECT combined_key, CAST(date_trunc('month', report_date) AS DATE) AS month,
       max(report_date) AS as_of,
       arg_max({'v': confirmed}, report_date).v AS confirmed,
       arg_max({'v': deaths}, report_date).v AS deaths,
       arg_max({'v': recovered}, report_date).v AS recovered
FROM clean GROUP BY 1, 2;
-- name: places_reporting_per_day
WITH firsts AS (
    SELECT country, combined_key, min(report_date) AS first_date FROM clean GROUP BY 1, 2
), r AS (
    SELECT country, report_date, CAST(count(DISTINCT combined_key) AS BIGINT) AS reporting FROM clean GROUP BY 1, 2
)
SELECT r.country, r.report_date, r.reporting,
       CAST((SELECT count(*) FROM firsts f WHERE f.country = r.country AND f.first_date <= r.report_date) AS BIGINT) AS known,
       CAST(r.reporting AS DOUBLE) / (SELECT count(*) FROM firsts f WHERE f.country = r.country AND f.first_date <= r.report_date) AS coverage
FROM r;
-- name: coordinate_drift
SELECT * FROM (
    SELECT combined_key, CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS pairs,
           max(latitude) - min(latitude) AS lat_range, max(longitude) - min(longitude) AS lon_range
    FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY combined_key)
WHERE pairs > 1;
-- name: active_mismatch
SELECT combined_key, report_date, active, confirmed - deaths - recovered AS expected_active,
       active - (confirmed - deaths - recovered) AS difference
FROM clean
WHERE active IS NOT NULL AND confirmed IS NOT NULL AND deaths IS NOT NULL AND recovered IS NOT NULL
  AND active <> confirmed - deaths - recovered;
-- name: unmatched_places
SELECT combined_key, arg_max(country, report_date) AS country, CAST(count(*) AS BIGINT) AS rows,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM clean
WHERE combined_key NOT IN (SELECT combined_key FROM place_lookup WHERE combined_key IS NOT NULL)
GROUP BY combined_key;
-- name: distinct_counts
SELECT CAST(count(DISTINCT country) AS BIGINT) AS countries, CAST(count(DISTINCT state) AS BIGINT) AS states,
       CAST(count(DISTINCT combined_key) AS BIGINT) AS places
FROM clean;
-- name: active_cases
SELECT combined_key, report_date, coalesce(active, confirmed - recovered - deaths) AS active,
       active IS NULL AND (confirmed - recovered - deaths) IS NOT NULL AS derived
FROM clean;
-- name: incidence_from_population
SELECT c.combined_key, c.report_date, p.population,
       coalesce(c.incidence_rate, CAST(c.confirmed AS DOUBLE) / NULLIF(CAST(p.population AS DOUBLE), 0) * 100000) AS incidence_rate
FROM clean c
LEFT JOIN (SELECT combined_key, arg_min(population, uid) AS population FROM place_lookup GROUP BY combined_key) p
  ON c.combined_key = p.combined_key;
-- name: filter_countries
SELECT * FROM clean WHERE country IN ('US', 'China', 'Korea, South', 'Taiwan');
-- name: star_join
SELECT f.*, l.admin2, l.state, l.country, l.latitude, l.longitude, d.date, d.year, d.month, d.week, d.weekday
FROM fact_cases f
LEFT JOIN dim_location l ON f.combined_key = l.combined_key
LEFT JOIN dim_date d ON f.datekey = d.datekey;
-- name: foreign_key_orphans
SELECT f.id, 'combined_key' AS fk, f.combined_key AS value
FROM fact_cases f WHERE f.combined_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_location l WHERE l.combined_key = f.combined_key)
UNION ALL
SELECT f.id, 'datekey', CAST(f.datekey AS VARCHAR)
FROM fact_cases f WHERE f.datekey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.datekey = f.datekey);
-- name: clamp_negative
SELECT id, raw_d AS raw_new_deaths, CASE WHEN raw_d < 0 THEN 0 ELSE raw_d END AS clamped_new_deaths,
       raw_r AS raw_new_recovered, CASE WHEN raw_r < 0 THEN 0 ELSE raw_r END AS clamped_new_recovered
FROM (SELECT id, deaths - lag(deaths) OVER w AS raw_d, recovered - lag(recovered) OVER w AS raw_r
      FROM fact_cases WINDOW w AS (PARTITION BY combined_key ORDER BY datekey));
-- name: increments_global
SELECT id, combined_key, datekey,
       CAST(coalesce(greatest(deaths - lag(deaths) OVER w, 0), 0) AS BIGINT) AS new_deaths_global,
       CAST(coalesce(greatest(recovered - lag(recovered) OVER w, 0), 0) AS BIGINT) AS new_recovered_global
FROM fact_cases WINDOW w AS (ORDER BY combined_key, datekey, id);
-- name: country_name_variants
SELECT raw_country, country, country IS DISTINCT FROM raw_country AS changed, rows, first_date, last_date
FROM (SELECT h.country_region AS raw_country,
             CASE WHEN contains(NULLIF(trim(h.country_region, ' '), ''), 'China') THEN 'China'
                  WHEN contains(NULLIF(trim(h.country_region, ' '), ''), 'Republic of Korea') THEN 'Korea, South'
                  WHEN contains(NULLIF(trim(h.country_region, ' '), ''), 'Cote d''Ivoir') THEN 'Cote d Ivoir'
                  WHEN contains(NULLIF(trim(h.country_region, ' '), ''), 'Taiwan*') THEN 'Taiwan'
                  ELSE NULLIF(trim(h.country_region, ' '), '') END AS country,
             CAST(count(*) AS BIGINT) AS rows, min(h.report_date) AS first_date, max(h.report_date) AS last_date
      FROM harmonized h WHERE h.country_region IS NOT NULL GROUP BY h.country_region);
-- name: duplicate_report_keys
SELECT combined_key, report_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       count(DISTINCT (last_update, confirmed, deaths, recovered)) = 1 AS identical
FROM standardized WHERE country IS NOT NULL AND report_date IS NOT NULL
GROUP BY combined_key, report_date HAVING count(*) > 1;
-- name: location_key_conflicts
SELECT concat_ws(', ', state, country) AS compat_key,
       CAST(count(DISTINCT combined_key) AS BIGINT) AS full_keys,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS BIGINT) AS coordinate_pairs
FROM standardized WHERE report_date IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT combined_key) > 1;
-- name: repair_source_key
SELECT file_id, line_no, source_key,
       CASE WHEN contains(k, 'Taiwan*') THEN 'Taiwan' ELSE k END AS repaired_key
FROM (SELECT file_id, line_no, source_key,
             CASE WHEN country_region IS NULL THEN concat_ws(', ', province_state, NULL) ELSE source_key END AS k
      FROM harmonized);
-- name: scan_reports_positional
SELECT file_id, line_no, c1 AS fips, c2 AS admin2, c3 AS province_state, c4 AS country_region, c5 AS last_update,
       c6 AS lat, c7 AS long_, c8 AS confirmed, c9 AS deaths, c10 AS recovered, c11 AS active, c12 AS combined_key,
       c13 AS incidence_rate, c14 AS case_fatality_ratio
FROM report_rows;
-- name: scan_report_range
SELECT * FROM harmonized WHERE report_date BETWEEN DATE '2020-12-25' AND DATE '2021-01-05';
-- name: late_file_arrivals
SELECT * FROM (
    SELECT file_id, arg_min(folder, landed_at) AS folder, arg_min(file_name, landed_at) AS file_name,
           CAST(try_strptime(substr(arg_min(file_name, landed_at), 1, 10), '%m-%d-%Y') AS DATE) AS report_date,
           min(landed_at) AS landed_at,
           CAST(CAST(min(landed_at) AS DATE) - CAST(try_strptime(substr(arg_min(file_name, landed_at), 1, 10), '%m-%d-%Y') AS DATE) AS INTEGER) AS lag_days
    FROM report_files GROUP BY file_id)
WHERE lag_days > 2;
-- name: file_line_audit
SELECT f.file_id, f.folder, f.file_name, f.byte_size, f.arrivals,
       CAST(coalesce(r.lines, 0) AS BIGINT) AS lines, CAST(coalesce(r.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(r.lines, 0) - coalesce(r.distinct_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(r.max_line_no AS INTEGER) AS max_line_no
FROM (SELECT file_id, arg_min(folder, landed_at) AS folder, arg_min(file_name, landed_at) AS file_name,
             arg_min(byte_size, landed_at) AS byte_size, CAST(count(*) AS BIGINT) AS arrivals
      FROM report_files GROUP BY file_id) f
LEFT JOIN (SELECT file_id, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line_no
           FROM report_rows GROUP BY file_id) r ON f.file_id = r.file_id;
-- name: ingest_new_files
SELECT file_id, folder, file_name, stem, landed_at,
       row_number() OVER (PARTITION BY folder, stem ORDER BY landed_at, file_id) = 1 AS landed
FROM (SELECT file_id, arg_min(folder, landed_at) AS folder, arg_min(file_name, landed_at) AS file_name,
             split_part(arg_min(file_name, landed_at), '.', 1) AS stem, min(landed_at) AS landed_at
      FROM report_files GROUP BY file_id);
-- name: land_raw_reports
SELECT CAST(try_strptime(substr(f.file_name, 1, 10), '%m-%d-%Y') AS DATE) AS report_date, f.folder, f.file_name,
       r.file_id, r.line_no, r.c1, r.c2, r.c3, r.c4, r.c5, r.c6, r.c7, r.c8, r.c9, r.c10, r.c11, r.c12, r.c13, r.c14
FROM report_rows r
JOIN (SELECT file_id, arg_min(folder, landed_at) AS folder, arg_min(file_name, landed_at) AS file_name
      FROM report_files GROUP BY file_id) f ON r.file_id = f.file_id;
-- name: sql_step
SELECT l.country, d.year, d.month, SUM(f.new_deaths) AS new_deaths, COUNT(*) AS fact_rows
FROM fact_cases f
JOIN dim_location l ON f.combined_key = l.combined_key
JOIN dim_date d ON f.datekey = d.datekey
GROUP BY l.country, d.year, d.month;
-- name: dim_location_compat
SELECT DISTINCT combined_key, state, country, latitude, longitude FROM compat_staging;
-- name: daily_new_by_country_compat
WITH f AS (
    SELECT combined_key, datekey, deaths, recovered,
           row_number() OVER (ORDER BY datekey, combined_key, deaths NULLS FIRST, recovered NULLS FIRST,
                              active NULLS FIRST, incidence_rate NULLS FIRST, case_fatality_ratio NULLS FIRST) AS id
    FROM compat_staging WHERE date IS NOT NULL
), g AS (
    SELECT combined_key, datekey,
           coalesce(greatest(deaths - lag(deaths) OVER w, 0), 0) AS nd,
           coalesce(greatest(recovered - lag(recovered) OVER w, 0), 0) AS nr
    FROM f WINDOW w AS (ORDER BY combined_key, datekey, id)
), dd AS (
    SELECT DISTINCT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS datekey FROM compat_staging WHERE date IS NOT NULL
), loc AS (
    SELECT DISTINCT combined_key, state, country, latitude, longitude FROM compat_staging
)
SELECT l.country, d.date, CAST(sum(g.nd) AS BIGINT) AS new_deaths, CAST(sum(g.nr) AS BIGINT) AS new_recovered,
       CAST(count(*) AS BIGINT) AS rows
FROM g JOIN loc l ON g.combined_key = l.combined_key JOIN dd d ON g.datekey = d.datekey
GROUP BY l.country, d.date;
-- name: missing_report_days
WITH cat AS (
    SELECT file_id, arg_min(folder, landed_at) AS folder,
           CAST(try_strptime(substr(arg_min(file_name, landed_at), 1, 10), '%m-%d-%Y') AS DATE) AS d,
           regexp_replace(regexp_replace(arg_min(header, landed_at), '^\x{FEFF}', ''), '\r$', '') AS h
    FROM report_files GROUP BY file_id
), flags AS (
    SELECT folder, d,
           bool_or(h IN (
        'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered',
        'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude',
        'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key',
        'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio',
        'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio')) AS usable,
           bool_or(h = '404: Not Found') AS err,
           bool_or(h IS NULL) AS empty
    FROM cat GROUP BY folder, d
), grid AS (
    SELECT f.folder, CAST(g.range AS DATE) AS report_date
    FROM (SELECT DISTINCT folder FROM cat) f,
         range((SELECT min(d) FROM cat), (SELECT max(d) FROM cat) + INTERVAL 1 DAY, INTERVAL 1 DAY) g
)
SELECT grid.folder, grid.report_date,
       CASE WHEN coalesce(err, false) THEN 'error_page' WHEN coalesce(empty, false) THEN 'empty' ELSE 'missing' END AS status
FROM grid LEFT JOIN flags ON grid.folder = flags.folder AND grid.report_date = flags.d
WHERE NOT coalesce(usable, false);
-- name: layout_drift_report
WITH cat AS (
    SELECT file_id, arg_min(header, landed_at) AS raw,
           CAST(try_strptime(substr(arg_min(file_name, landed_at), 1, 10), '%m-%d-%Y') AS DATE) AS d
    FROM report_files GROUP BY file_id
), clean_h AS (
    SELECT *, regexp_replace(regexp_replace(raw, '^\x{FEFF}', ''), '\r$', '') AS h FROM cat WHERE raw IS NOT NULL
)
SELECT h AS header,
       CASE h WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered' THEN 'L1'
              WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude' THEN 'L3'
              WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key' THEN 'L2'
              WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 'L4'
              WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio' THEN 'L5'
       END AS layout,
       CAST(count(*) AS BIGINT) AS files, min(d) AS first_date, max(d) AS last_date,
       CAST(count(*) FILTER (WHERE starts_with(raw, chr(65279))) AS BIGINT) AS bom_files,
       CAST(count(*) FILTER (WHERE ends_with(raw, chr(13))) AS BIGINT) AS cr_files
FROM clean_h GROUP BY h;
-- name: constraint_violations
SELECT 'dim_date' AS table_name, 'datekey' AS column_name, 'primary_key' AS rule,
       CAST(coalesce(sum(CASE WHEN datekey IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT datekey, count(*) AS n FROM dim_date GROUP BY datekey)
UNION ALL
SELECT 'dim_location', 'combined_key', 'primary_key',
       CAST(coalesce(sum(CASE WHEN combined_key IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT combined_key, count(*) AS n FROM dim_location GROUP BY combined_key)
UNION ALL
SELECT 'fact_cases', 'id', 'primary_key',
       CAST(coalesce(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
FROM (SELECT id, count(*) AS n FROM fact_cases GROUP BY id)
UNION ALL
SELECT 'dim_location', 'country', 'not_null', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'dim_location', 'combined_key', 'max_length', CAST(count(*) FILTER (WHERE length(combined_key) > 255) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'dim_location', 'state', 'max_length', CAST(count(*) FILTER (WHERE length(state) > 255) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'dim_location', 'country', 'max_length', CAST(count(*) FILTER (WHERE length(country) > 255) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'fact_cases', 'combined_key', 'not_null', CAST(count(*) FILTER (WHERE combined_key IS NULL) AS BIGINT) FROM fact_cases
UNION ALL
SELECT 'fact_cases', 'datekey', 'not_null', CAST(count(*) FILTER (WHERE datekey IS NULL) AS BIGINT) FROM fact_cases
UNION ALL
SELECT 'dim_date', 'quarter', 'max_length', CAST(count(*) FILTER (WHERE length(quarter) > 255) AS BIGINT) FROM dim_date
UNION ALL
SELECT 'dim_date', 'month_name', 'max_length', CAST(count(*) FILTER (WHERE length(month_name) > 255) AS BIGINT) FROM dim_date
UNION ALL
SELECT 'dim_date', 'weekday', 'max_length', CAST(count(*) FILTER (WHERE length(weekday) > 255) AS BIGINT) FROM dim_date;
-- name: preview_rows
WITH o AS (
    SELECT *, row_number() OVER (ORDER BY country NULLS FIRST, state NULLS FIRST, report_date, combined_key) AS rn,
           count(*) OVER () AS n
    FROM clean
)
SELECT CAST(rn AS INTEGER) AS position, report_date, datekey, year, month, day, admin2, state, country, combined_key,
       latitude, longitude, confirmed, deaths, recovered, active, incidence_rate, case_fatality_ratio, update_time
FROM o WHERE rn <= 20
UNION ALL
SELECT CAST(rn - n - 1 AS INTEGER), report_date, datekey, year, month, day, admin2, state, country, combined_key,
       latitude, longitude, confirmed, deaths, recovered, active, incidence_rate, case_fatality_ratio, update_time
FROM o WHERE rn > n - 20;
-- name: monthly_new_by_income_band
SELECT CAST(date_trunc('month', d.date) AS DATE) AS month, a.income_band,
       CAST(sum(d.new_confirmed) AS BIGINT) AS new_confirmed, CAST(sum(d.new_deaths) AS BIGINT) AS new_deaths
FROM daily d LEFT JOIN country_areas a ON a.country_region = d.country GROUP BY 1, 2;
-- name: report_manifest
SELECT f.folder, CAST(d.day AS DATE) AS report_date, strftime(d.day, '%m-%d-%Y') || '.csv' AS file_name,
       (SELECT min(r.landed_at) FROM report_files r WHERE r.folder = f.folder AND r.file_name = strftime(d.day, '%m-%d-%Y') || '.csv') AS landed_at
FROM (SELECT DISTINCT folder FROM report_files) f,
     (SELECT unnest(generate_series(DATE '2020-03-24', DATE '2021-03-31', INTERVAL 1 DAY)) AS day) d;
-- name: build_area_day_table
WITH joined AS (
    SELECT l.country, l.state, l.admin2, d.date, f.new_confirmed, f.new_deaths, f.new_recovered
    FROM fact_cases f JOIN dim_location l ON l.combined_key = f.combined_key JOIN dim_date d ON d.datekey = f.datekey
), leveled AS (
    SELECT 'country' AS level, country, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS admin2, date,
           new_confirmed, new_deaths, new_recovered FROM joined
    UNION ALL
    SELECT 'state', country, state, NULL, date, new_confirmed, new_deaths, new_recovered FROM joined WHERE state IS NOT NULL
    UNION ALL
    SELECT 'county', country, state, admin2, date, new_confirmed, new_deaths, new_recovered FROM joined WHERE admin2 IS NOT NULL
), summed AS (
    SELECT level, country, state, admin2, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
           CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(new_recovered) AS BIGINT) AS new_recovered, count(*) AS places
    FROM leveled GROUP BY ALL
)
SELECT *, CAST(sum(new_confirmed) OVER (PARTITION BY level, country, state, admin2 ORDER BY date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg7_new_confirmed
FROM summed;
-- name: build_county_map_table
WITH coded AS (
    SELECT lpad(regexp_extract(trim(fips, ' '), '^([0-9]{1,5})(\.0)?$', 1), 5, '0') AS fips, report_date AS date,
           confirmed, update_time, file_id, line_no
    FROM standardized WHERE regexp_full_match(trim(fips, ' '), '[0-9]{1,5}(\.0)?')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fips, date ORDER BY update_time DESC NULLS LAST, file_id DESC, line_no DESC) AS rn FROM coded
), days AS (
    SELECT fips, date, confirmed,
           CAST(greatest(coalesce(confirmed - lag(confirmed) OVER (PARTITION BY fips ORDER BY date), 0), 0) AS BIGINT) AS new_confirmed
    FROM ranked WHERE rn = 1
), weeks AS (
    SELECT *, CAST(sum(new_confirmed) OVER (PARTITION BY fips ORDER BY date
                   RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sum7_new_confirmed
    FROM days
), residents AS (
    SELECT lpad(regexp_extract(trim(fips, ' '), '^([0-9]{1,5})(\.0)?$', 1), 5, '0') AS fips, population,
           row_number() OVER (PARTITION BY lpad(regexp_extract(trim(fips, ' '), '^([0-9]{1,5})(\.0)?$', 1), 5, '0') ORDER BY uid) AS rn
    FROM place_lookup WHERE regexp_full_match(trim(fips, ' '), '[0-9]{1,5}(\.0)?')
)
SELECT w.*, r.population, CAST(w.sum7_new_confirmed AS DOUBLE) / NULLIF(CAST(r.population AS DOUBLE), 0) * 100000 AS per_100k
FROM weeks w LEFT JOIN residents r ON r.fips = w.fips AND r.rn = 1;
-- name: build_gapless_series
WITH spans AS (
    SELECT f.combined_key, d.date AS reported_on, f.new_confirmed, f.new_deaths, f.new_recovered,
           coalesce(lag(d.date) OVER (PARTITION BY f.combined_key ORDER BY d.date) + 1, d.date) AS first_day
    FROM fact_cases f JOIN dim_date d ON d.datekey = f.datekey
), days AS (
    SELECT *, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(reported_on AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date,
           reported_on - first_day + 1 AS n
    FROM spans
)
SELECT combined_key, date, date = reported_on AS reported, CAST(new_confirmed AS DOUBLE) / n AS new_confirmed,
       CAST(new_deaths AS DOUBLE) / n AS new_deaths, CAST(new_recovered AS DOUBLE) / n AS new_recovered
FROM days;
-- name: recover_blank_provinces
WITH lines AS (
    SELECT DISTINCT ON (file_id, line_no) * REPLACE (NULLIF(trim(state, chr(32) || chr(160)), '') AS state)
    FROM standardized WHERE country IS NOT NULL AND report_date IS NOT NULL
), located AS (
    SELECT * FROM lines WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), known AS (
    SELECT country, admin2, latitude, longitude, min(state) AS state
    FROM located WHERE state IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT state) = 1
)
SELECT b.file_id, b.line_no, b.report_date, b.admin2, k.state, b.country, concat_ws(', ', b.admin2, k.state, b.country) AS combined_key
FROM located b JOIN known k ON k.country = b.country AND k.admin2 IS NOT DISTINCT FROM b.admin2
     AND k.latitude = b.latitude AND k.longitude = b.longitude
WHERE b.state IS NULL;
-- name: build_repaired_fact
WITH recovered AS (
    WITH lines AS (
        SELECT DISTINCT ON (file_id, line_no) * REPLACE (NULLIF(trim(state, chr(32) || chr(160)), '') AS state)
        FROM standardized WHERE country IS NOT NULL AND report_date IS NOT NULL
    ), located AS (
        SELECT * FROM lines WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
    ), known AS (
        SELECT country, admin2, latitude, longitude, min(state) AS state
        FROM located WHERE state IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT state) = 1
    )
    SELECT b.file_id, b.line_no, b.report_date, b.admin2, k.state, b.country, concat_ws(', ', b.admin2, k.state, b.country) AS combined_key
    FROM located b JOIN known k ON k.country = b.country AND k.admin2 IS NOT DISTINCT FROM b.admin2
         AND k.latitude = b.latitude AND k.longitude = b.longitude
    WHERE b.state IS NULL
), lines AS (
    SELECT DISTINCT ON (s.file_id, s.line_no) s.* REPLACE (coalesce(r.state, s.state) AS state, coalesce(r.combined_key, s.combined_key) AS combined_key)
    FROM standardized s LEFT JOIN recovered r ON r.file_id = s.file_id AND r.line_no = s.line_no
    WHERE s.country IS NOT NULL AND s.report_date IS NOT NULL
), placed AS (
    SELECT *, array_to_string(list_filter(
               list_transform([admin2, state, country], lambda x: trim(regexp_replace(lower(x), '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ')),
               lambda x: x <> ''), ', ') AS place
    FROM lines
), names AS (
    SELECT place, combined_key, row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, combined_key) AS rn
    FROM placed GROUP BY place, combined_key
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY place, report_date ORDER BY update_time DESC NULLS LAST, file_id DESC, line_no DESC) AS rn
    FROM placed
)
SELECT n.combined_key, CAST(strftime(r.report_date, '%Y%m%d') AS INTEGER) AS datekey, r.confirmed, r.deaths, r.recovered,
       CAST(greatest(coalesce(r.confirmed - lag(r.confirmed) OVER w, 0), 0) AS BIGINT) AS new_confirmed,
       CAST(greatest(coalesce(r.deaths - lag(r.deaths) OVER w, 0), 0) AS BIGINT) AS new_deaths,
       CAST(greatest(coalesce(r.recovered - lag(r.recovered) OVER w, 0), 0) AS BIGINT) AS new_recovered
FROM ranked r JOIN names n ON n.place = r.place AND n.rn = 1
WHERE r.rn = 1
WINDOW w AS (PARTITION BY r.place ORDER BY r.report_date);
