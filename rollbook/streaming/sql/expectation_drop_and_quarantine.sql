SELECT source_file_path, sheet_row, Course_ID, Total,
       CASE WHEN failures = [] THEN 'accepted' ELSE 'quarantine' END AS destination,
       coalesce(array_to_string(failures, ','), '') AS failed_rules
FROM tested
