select site, check_name, check_name || '_visits' check_name_app, fact_visits_prop value_output from cfd_output
union all select site, check_name, check_name || '_person', fact_pts_prop from cfd_output
