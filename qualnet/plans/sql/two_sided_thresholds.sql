select check_type, check_name, application, max(case when threshold_operator = 'lt' then threshold end) lt,
  max(case when threshold_operator = 'gt' then threshold end) gt from threshold_limits group by check_type, check_name, application
