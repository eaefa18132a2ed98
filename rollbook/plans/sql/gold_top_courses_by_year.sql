SELECT Course_ID, Course_Title, Course_Name, Course_Department, year, term,
       sum(UGrad)::BIGINT AS UGrad_enrollments,
       sum(Grad)::BIGINT AS Grad_enrollments,
       sum(NonDegree)::BIGINT AS NonDegree_enrollments,
       sum(XReg)::BIGINT AS XReg_enrollments,
       sum(VUS)::BIGINT AS VUS_enrollments,
       sum(Employee)::BIGINT AS Employee_enrollments,
       sum(Withdraw)::BIGINT AS Withdraw_count,
       sum(Total)::BIGINT AS Total_enrollments
FROM windowed SEMI JOIN top_courses USING (Course_ID, Course_Title, Course_Name, Course_Department)
GROUP BY ALL
