-- The rows of department_suggestions, without the suggestion.
SELECT DISTINCT folder, Course_ID, Course_Title, Course_Name, Course_Department
FROM silver
WHERE Course_Department IN ('', 'Unknown') OR regexp_matches(Course_ID, '[05]$')
