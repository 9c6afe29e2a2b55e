select check_type, check_name || '_' || application check_name_app, check_name, threshold::double threshold,
  threshold_operator, 'v59' database_version, 'default' site from threshold_limits
