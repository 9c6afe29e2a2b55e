with r as (select site, domain, check_type, check_name, check_desc, database_version, month_end, row_cts, row_pts, total_pt,
    case when row_pts = 0 or total_pt = 0 then 0 else row_pts::double / total_pt * 10000 end row_ratio from fot_output)
select * from r
union all select 'allsite_median', null, check_type, check_name, check_desc, database_version, month_end, null, null, null,
  quantile_cont(row_ratio, 0.5) from r group by check_type, check_name, check_desc, database_version, month_end
union all select 'allsite_mean', null, check_type, check_name, check_desc, database_version, month_end, null, null, null,
  avg(row_ratio) from r group by check_type, check_name, check_desc, database_version, month_end
