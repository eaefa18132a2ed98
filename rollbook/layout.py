"""Class enrollment report layout and the column names shared by all layers."""

# The fourteen columns of a report, left to right.
TEXT_COLUMNS = (
    "Course_ID",
    "Course_Title",
    "Course_Name",
    "Course_Section_Code",
    "Course_Department",
    "Instructor_Full_Name",
)
STUDENT_CATEGORIES = ("UGrad", "Grad", "NonDegree", "XReg", "VUS", "Employee")
COUNT_COLUMNS = (*STUDENT_CATEGORIES, "Withdraw", "Total")
CELL_COLUMNS = (*TEXT_COLUMNS, *COUNT_COLUMNS)
HEADINGS = tuple(name.replace("_", " ") for name in CELL_COLUMNS)

# Raw positional names for the same columns (A to N in the sheet).
GRID_COLUMNS = tuple(f"_c{position}" for position in range(len(CELL_COLUMNS)))

# Header and footer markers that the reporting tool prints around the data rows, top to bottom.
TITLE_TEXT = "Class Enrollment Summary"
TIME_RUN_TEXT = "Time run:"
HEADER_TEXT = "Course ID"
GRAND_TOTAL_TEXT = "Grand Total"
CRITERIA_TEXT = "Class Acad Career Code"
CRITERIA_JOINER = "and"
ROW_COUNT_TEXT = "Rows 1 -"

# Sentinel values for missing strings and years in the silver layer.
UNKNOWN = "Unknown"
NO_YEAR = 0

PATH_COLUMN = "source_file_path"
VIOLATION_FLAG = "has_expectation_violation"

ROW_KEY = (PATH_COLUMN, "sheet_row")
COURSE_KEY = ("Course_ID", "Course_Title", "Course_Name", "Course_Department")
SECTION_KEY = ("Course_ID", "Course_Section_Code")
SERIES_KEY = ("folder", "year", "term")

BRONZE_COLUMNS = (*CELL_COLUMNS, PATH_COLUMN)
SILVER_COLUMNS = (*CELL_COLUMNS, "year", "term", VIOLATION_FLAG)
AUDITED_COLUMNS = (*COUNT_COLUMNS, "year", "term", *TEXT_COLUMNS)
