SELECT software_name, software_version, count(DISTINCT id)::BIGINT AS measurements,
       count(DISTINCT id) FILTER (WHERE probe_ip IS NOT NULL AND probe_ip <> '127.0.0.1')::BIGINT AS exposed,
       count(DISTINCT probe_cc) FILTER (WHERE probe_ip IS NOT NULL AND probe_ip <> '127.0.0.1')::BIGINT AS exposed_countries,
       CASE WHEN count(DISTINCT id) > 0
            THEN count(DISTINCT id) FILTER (WHERE probe_ip IS NOT NULL AND probe_ip <> '127.0.0.1') / count(DISTINCT id) END
         AS exposed_share
FROM measurements GROUP BY 1, 2
