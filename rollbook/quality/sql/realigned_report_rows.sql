SELECT DISTINCT source_file_path, sheet_row,
       cells[1] AS Course_ID, cells[2] AS Course_Title, cells[3] AS Course_Name,
       cells[4] AS Course_Section_Code, cells[5] AS Course_Department,
       cells[6] AS Instructor_Full_Name, cells[7] AS UGrad, cells[8] AS Grad, cells[9] AS NonDegree,
       cells[10] AS XReg, cells[11] AS VUS, cells[12] AS Employee, cells[13] AS Withdraw,
       cells[14] AS Total
FROM realigned
WHERE is_moved
