"""The enrollment job: landing folder to bronze, bronze to silver and audit, silver to gold."""
