WITH picked AS (
  SELECT id, batch_id, bucket_date, test_keys.success AS success,
         CASE WHEN test_name = 'vanilla_tor' AND test_keys.success IS NOT NULL THEN list_transform(
           list_filter(string_split(test_keys.tor_log, chr(10)), lambda l: regexp_matches(l, '\[[a-z]+\] ')),
           lambda l: {'severity': regexp_extract(l, '\[([a-z]+)\] ', 1),
                      'template': regexp_replace(regexp_extract(l, '(?s)\[[a-z]+\] (.*)$', 1), '[^ ]*[0-9][^ ]*', '#', 'g')}) END AS found
  FROM measurements
), runs AS (
  SELECT id, success, found FROM picked
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, success DESC NULLS LAST, found DESC NULLS LAST) = 1
), known AS (SELECT * FROM runs WHERE found IS NOT NULL),
messages AS (
  SELECT id, success, m.severity, m.template FROM (SELECT id, success, unnest(found) AS m FROM known)
), kinds AS (
  SELECT severity, template, count(*) AS lines, count(DISTINCT id) AS runs, count(DISTINCT id) FILTER (NOT success) AS failed
  FROM messages GROUP BY severity, template
), every AS (SELECT count(*) AS runs, count(*) FILTER (NOT success) AS failed FROM known)
SELECT k.*, k.failed / k.runs AS failure_rate,
       CASE WHEN e.runs > k.runs THEN (e.failed - k.failed) / (e.runs - k.runs) END AS other_failure_rate
FROM kinds k, every e
