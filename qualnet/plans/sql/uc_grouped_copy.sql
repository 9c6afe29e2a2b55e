select site, measure, check_type, database_version, check_name, total_rows, unmapped_rows, unmapped_prop from uc_output
