"""Data quality checks for source reports and for records dropped during the warehouse load."""
