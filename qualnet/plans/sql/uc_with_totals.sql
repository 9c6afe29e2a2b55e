with ucw as (select site, measure, check_type, database_version, check_name, total_rows, unmapped_rows, unmapped_prop,
    check_name || '_rows' check_name_app from uc_output
  union all select 'total', measure, check_type, database_version, check_name, coalesce(sum(total_rows), 0),
    coalesce(sum(unmapped_rows), 0), coalesce(coalesce(sum(unmapped_rows), 0)::double / nullif(coalesce(sum(total_rows), 0), 0), 0),
    check_name || '_rows' from uc_output group by measure, check_type, database_version, check_name)
select * from ucw
