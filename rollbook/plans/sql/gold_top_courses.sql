SELECT * FROM top_courses
