SELECT source_file_path, sheet_row, Course_ID, Total,
       UGrad::BIGINT + Grad + NonDegree + XReg + VUS + Employee AS category_sum,
       Total - category_sum AS difference,
       has_expectation_violation
FROM silver_once
WHERE difference <> 0
