SELECT folder, year, term, Course_ID, Course_Section_Code, Instructor_Full_Name,
       UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total, source_file_path, landed_at
FROM silver
WHERE year <> 0 AND term <> 'Unknown'
QUALIFY 1 = row_number() OVER (
    PARTITION BY folder, year, term, Course_ID, Course_Section_Code
    ORDER BY landed_at DESC, source_file_path DESC, sheet_row DESC
)
