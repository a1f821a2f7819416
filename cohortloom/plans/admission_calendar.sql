-- uses: import_demographics
SELECT usubjid, date_admit,
       year(date_admit)::INTEGER AS calendar_year_admit,
       month(date_admit)::INTEGER AS calendar_month_admit,
       strftime(date_admit, '%m-%Y') AS slider_monthyear,
       if(date_admit BETWEEN '2019-12-29' AND '2019-12-31', 2020, calendar_year_admit)
           AS year_admit,
       ((dayofyear(wednesday) - 1) // 7 + 1)::INTEGER AS epiweek_admit,
       year_admit || '-' || epiweek_admit AS year_epiweek_admit,
       year(wednesday)::INTEGER AS epi_year,
       date_admit > DATE '2022-12-27' AS embargo_length
FROM (SELECT *, date_admit + (3 - dayofweek(date_admit))::INTEGER AS wednesday
      FROM import_demographics)
