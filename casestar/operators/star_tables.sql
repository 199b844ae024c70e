-- name: dim_location
-- One row per place key: names from its latest report, coordinates from its
-- latest report with both present.  Reads the view `clean`.
SELECT combined_key,
       arg_max(admin2, report_date) AS admin2,
       arg_max(state, report_date) AS state,
       arg_max(country, report_date) AS country,
       arg_max(latitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN report_date END) AS latitude,
       arg_max(longitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN report_date END) AS longitude
FROM clean
GROUP BY combined_key;
-- name: dim_date
-- One row per report date with calendar attributes.  Reads the view `clean`.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       d AS date,
       CAST(quarter(d) AS INTEGER) AS quarter_num,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week,
       strftime(d, '%A') AS weekday,
       CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_num
FROM (SELECT DISTINCT report_date AS d FROM clean);
-- name: fact_cases
-- The case fact: dense ids by date and key, per-place clamped increments.
-- Reads the view `clean`.
SELECT CAST(row_number() OVER (ORDER BY datekey, combined_key) AS BIGINT) AS id,
       combined_key, datekey, confirmed, deaths, recovered, active, incidence_rate, case_fatality_ratio,
       CAST(coalesce(greatest(confirmed - lag(confirmed) OVER w, 0), 0) AS BIGINT) AS new_confirmed,
       CAST(coalesce(greatest(deaths - lag(deaths) OVER w, 0), 0) AS BIGINT) AS new_deaths,
       CAST(coalesce(greatest(recovered - lag(recovered) OVER w, 0), 0) AS BIGINT) AS new_recovered
FROM clean
WINDOW w AS (PARTITION BY combined_key ORDER BY datekey);
-- name: daily_new_by_country
-- New counts per country and day.  Reads the views `fact_cases`,
-- `dim_location` and `dim_date`.
SELECT l.country, d.date,
       CAST(sum(f.new_confirmed) AS BIGINT) AS new_confirmed,
       CAST(sum(f.new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(f.new_recovered) AS BIGINT) AS new_recovered,
       CAST(count(*) AS BIGINT) AS places
FROM fact_cases f
JOIN dim_location l ON f.combined_key = l.combined_key
JOIN dim_date d ON f.datekey = d.datekey
GROUP BY l.country, d.date;
