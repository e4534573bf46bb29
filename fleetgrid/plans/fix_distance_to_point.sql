SELECT *, 2 * 6370996.81 * asin(sqrt((
         pow(sin((radians(lat) - radians(34.80)) / 2), 2)
         + cos(radians(34.80)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(113.55)) / 2), 2)))) AS dist_m
FROM fixes
