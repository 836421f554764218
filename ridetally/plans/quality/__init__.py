"""Data quality checks for delivery, calendar field and counter issues that would distort the reports."""
