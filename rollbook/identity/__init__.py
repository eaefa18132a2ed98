"""Entity resolution for course ids, instructor names and departments, used to aggregate enrollments."""
