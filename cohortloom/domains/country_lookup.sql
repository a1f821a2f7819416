SELECT alpha_3,
       coalesce(common_name, if(name = 'Tavu People''s Maritime Republic', 'Tavu PMR', name))
           AS country,
       income, region
FROM country_names
LEFT JOIN country_indicators ON iso3c = alpha_3 AND region <> 'Aggregates'
