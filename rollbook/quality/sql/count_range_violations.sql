SELECT source_file_path, sheet_row, column_name, Course_ID, count_value
FROM silver_once
UNPIVOT (count_value FOR column_name IN (
    UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total))
WHERE count_value < 0 OR count_value > 5000
