select site, check_name, month_end, row_cts::double row_cts from fot_output
union all select 'mean_val', check_name, month_end, avg(row_cts) from fot_output group by check_name, month_end
union all select 'median_val', check_name, month_end, quantile_cont(row_cts, 0.5) from fot_output group by check_name, month_end
