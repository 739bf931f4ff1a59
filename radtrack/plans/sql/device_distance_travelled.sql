WITH dd AS (SELECT DISTINCT * FROM device_days), s0 AS (
  SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo, row_number() OVER w AS i
  FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST)
), v0 AS (
  SELECT *, atan(0.9966471893352525 * tan(radians(pla))) AS u1, atan(0.9966471893352525 * tan(radians(latitude))) AS u2,
    atan2(sin(radians(longitude - plo)), cos(radians(longitude - plo))) AS big_l
  FROM s0
), l0 AS (SELECT *, big_l AS lam FROM v0),
a0 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l0
), b0 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a0
), c0 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b0
), d0 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c0
), l1 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d0
),
a1 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l1
), b1 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a1
), c1 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b1
), d1 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c1
), l2 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d1
),
a2 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l2
), b2 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a2
), c2 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b2
), d2 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c2
), l3 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d2
),
a3 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l3
), b3 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a3
), c3 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b3
), d3 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c3
), l4 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d3
),
a4 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l4
), b4 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a4
), c4 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b4
), d4 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c4
), l5 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d4
),
a5 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l5
), b5 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a5
), c5 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b5
), d5 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c5
), l6 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d5
),
a6 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l6
), b6 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a6
), c6 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b6
), d6 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c6
), l7 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d6
),
a7 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l7
), b7 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a7
), c7 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b7
), d7 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c7
), l8 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d7
),
a8 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l8
), b8 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a8
), c8 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b8
), d8 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c8
), l9 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d8
),
a9 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l9
), b9 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a9
), c9 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b9
), d9 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c9
), l10 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d9
),
a10 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l10
), b10 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a10
), c10 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b10
), d10 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c10
), l11 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d10
),
a11 AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l11
), b11 AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM a11
), c11 AS (
  SELECT *, 1 - sa * sa AS ca2 FROM b11
), d11 AS (
  SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
    0.0033528106647474805 / 16 * ca2 * (4 + 0.0033528106647474805 * (4 - 3 * ca2)) AS cc FROM c11
), l12 AS (
  SELECT * EXCLUDE (lam, ss, cs, sigma, sa, ca2, c2sm, cc),
    big_l + (1 - cc) * 0.0033528106647474805 * sa * (sigma + cc * ss * (c2sm + cc * cs * (-1 + 2 * c2sm * c2sm))) AS lam
  FROM d11
),
fa AS (
  SELECT *, sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss,
    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs
  FROM l12
), fb AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE cos(u1) * cos(u2) * sin(lam) / ss END AS sa FROM fa
), fc AS (SELECT *, 1 - sa * sa AS ca2 FROM fb),
fd AS (SELECT *, CASE WHEN ca2 = 0 THEN 0.0 ELSE cs - 2 * sin(u1) * sin(u2) / ca2 END AS c2sm,
  ca2 * 0.006739496742276434 AS usq FROM fc),
fe AS (SELECT *, 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS ka,
  usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS kb FROM fd),
geo AS (
  SELECT *, CASE
    WHEN i = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL THEN 0.0
    WHEN i = 1 THEN NULL
    WHEN pla IS NULL OR plo IS NULL OR latitude IS NULL OR longitude IS NULL THEN NULL
    WHEN pla = latitude AND plo = longitude THEN 0.0
    WHEN ss = 0 THEN 0.0
    ELSE 6356752.314245179 * ka * (sigma - kb * ss * (c2sm + kb / 4 * (cs * (-1 + 2 * c2sm * c2sm)
         - kb / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))) END AS movement_m
  FROM fe
)
SELECT device_id, count(*) AS rows, coalesce(sum(CASE WHEN i > 1 THEN movement_m END), 0.0) AS total_m,
  max(CASE WHEN i > 1 THEN movement_m END) AS max_step_m, count(*) FILTER (WHERE status = 'Moving') AS moving_days,
  min(measurement_day) AS first_day, max(measurement_day) AS last_day
FROM geo GROUP BY device_id
