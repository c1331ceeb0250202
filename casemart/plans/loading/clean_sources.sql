SELECT * EXCLUDE (fault) FROM cleaned_rows
