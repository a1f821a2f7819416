-- uses: lab_sizes, site_unit_factors
WITH RECURSIVE fit(step, lbtestcd, centre, spread, stray, low, mid, high) AS (
    SELECT DISTINCT 0, lbtestcd, log(usual_median), 3e-1, 1e-2, 5e-2, 9e-1, 5e-2
    FROM site_unit_factors
    UNION ALL
    SELECT step + 1, lbtestcd, centre + misses / fitted,
           least(sqrt((squares + 0.09) / fitted - pow(misses / fitted, 2)), 0.75),
           (n_stray + 0.01) / (fitted + n_stray),
           (n_low + 0.05) / fitted, (n_mid + 0.9) / fitted, (n_high + 0.05) / fitted
    FROM (
        SELECT step, lbtestcd, centre, sum(w * a) AS n_low, sum(w * b) AS n_mid, sum(w * c) AS n_high,
               sum(w * stray / 12) AS n_stray, sum(w * (a + b + c)) + 1 AS fitted,
               sum(w * (a * (d + 3) + b * d + c * (d - 3))) AS misses,
               sum(w * (a * pow(d + 3, 2) + b * d * d + c * pow(d - 3, 2))) AS squares
        FROM (
            SELECT *, size - centre AS d, (1 - stray) / spread / sqrt(2 * pi()) AS peak,
                   low * peak * exp(-pow((d + 3) / spread, 2) / 2) AS a,
                   mid * peak * exp(-pow(d / spread, 2) / 2) AS b,
                   high * peak * exp(-pow((d - 3) / spread, 2) / 2) AS c,
                   n / (a + b + c + stray / 12) AS w
            FROM fit JOIN lab_sizes USING (lbtestcd) WHERE step < 40)
        GROUP BY step, lbtestcd, centre)
)
SELECT * EXCLUDE (step) FROM fit WHERE step = 40
