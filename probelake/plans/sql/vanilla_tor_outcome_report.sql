WITH {{vt_day}}
SELECT country, platform, success, count(*)::BIGINT AS count FROM vt GROUP BY 1, 2, 3
ORDER BY country ASC NULLS FIRST, platform ASC NULLS FIRST, success ASC NULLS FIRST
