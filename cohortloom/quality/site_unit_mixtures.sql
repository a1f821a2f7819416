-- uses: lab_sizes, lab_curves
WITH RECURSIVE bands AS (
    SELECT *, (1 - stray) / spread / sqrt(2 * pi()) AS peak, stray / 12 AS s,
           peak * exp(-pow((size + 3 - centre) / spread, 2) / 2) AS a,
           peak * exp(-pow((size - centre) / spread, 2) / 2) AS b,
           peak * exp(-pow((size - 3 - centre) / spread, 2) / 2) AS c
    FROM lab_sizes JOIN lab_curves USING (lbtestcd)
), shares(step, site, lbtestcd, p, q, r) AS (
    SELECT DISTINCT 0, site, lbtestcd, low, mid, high FROM bands
    UNION ALL
    SELECT step + 1, site, lbtestcd,
           (sum(w * p * a) + low) / (sum(n - w * s) + 1),
           (sum(w * q * b) + mid) / (sum(n - w * s) + 1),
           (sum(w * r * c) + high) / (sum(n - w * s) + 1)
    FROM (SELECT *, n / (p * a + q * b + r * c + s) AS w
          FROM shares JOIN bands USING (site, lbtestcd) WHERE step < 10)
    GROUP BY step, site, lbtestcd, low, mid, high
), judged AS (
    SELECT *, CASE greatest(p, q, r) WHEN p THEN 1e-3 WHEN q THEN 1 ELSE 1e3 END AS main,
           CASE greatest(p * a, q * b, r * c, s)
               WHEN p * a THEN 1e-3 WHEN q * b THEN 1 WHEN r * c THEN 1e3 END AS factor
    FROM shares JOIN bands USING (site, lbtestcd) WHERE step = 10
)
SELECT site, lbtestcd, sum(n)::BIGINT AS n_values, pow(10, centre) AS typical_value,
       p AS share_thousandth, q AS share_usual, r AS share_thousandfold,
       if(n_values >= 5, main, NULL) AS main_factor,
       if(n_values >= 5, sum(if(factor <> main, n, 0)), NULL)::BIGINT AS n_other_unit,
       sum(if(factor IS NULL, n, 0))::BIGINT AS n_stray,
       sum(if(factor <> divisor, n, 0))::BIGINT AS n_disagree,
       n_other_unit >= 5 AND n_other_unit >= 5e-2 * n_values AS is_mixed
FROM judged GROUP BY site, lbtestcd, centre, p, q, r, main
