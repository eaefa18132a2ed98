"""Trend reports that supplement the gold layer: by department, course, instructor and snapshot."""
