SELECT rule_name,
       count(*) FILTER (NOT list_contains(failures, rule_name)) AS passed_rows,
       count(*) FILTER (list_contains(failures, rule_name)) AS failed_rows
FROM unnest(['complete', 'counts_in_range', 'known_course', 'known_term']) AS rules(rule_name)
LEFT JOIN tested ON true
GROUP BY rule_name
