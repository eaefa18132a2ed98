-- Compares all pairs. DuckDB's levenshtein counts bytes, so it only narrows them down.
WITH names AS (
    SELECT folder, Instructor_Full_Name AS name, count(*) AS uses,
           trim(regexp_replace(
               translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\n\x{A0}]+', ' ', 'g'), ' ') AS plain
    FROM silver
    WHERE name NOT IN ('', 'Unknown', 'Staff') AND name NOT LIKE '%;%'
    GROUP BY folder, name
),
pairs AS MATERIALIZED (
    SELECT rare.folder, rare.name AS variant, common.name AS suggestion,
           rare.uses AS variant_rows, common.uses AS suggestion_rows,
           rare.plain AS a, common.plain AS b
    FROM names AS rare
    JOIN names AS common ON common.folder = rare.folder AND common.uses > rare.uses
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT * EXCLUDE (a, b)
FROM pairs
WHERE list_bool_or(list_transform(range(length(a) + 1), lambda i:
    left(a, i) = left(b, i)
    AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])))
QUALIFY 1 = row_number() OVER (
    PARTITION BY folder, variant ORDER BY suggestion_rows DESC, suggestion
)
