with site_w as (select domain, site, check_name, check_desc, month_end, row_cts::double x,
    0.25 * lag(row_cts, 1) over w + 0.25 * lead(row_cts, 1) over w + 0.5 * lag(row_cts, 12) over w denom
  from fot_output window w as (partition by site, check_name order by month_end)),
site_h as (select domain, site, check_name, check_desc, month_end, x / denom - 1 "check" from site_w where denom is not null and denom <> 0),
net_s as (select domain, month_end, check_name, check_desc, sum(row_cts) row_cts from fot_output group by domain, month_end, check_name, check_desc),
net_w as (select domain, check_name, check_desc, month_end, row_cts::double x,
    0.25 * lag(row_cts, 1) over w + 0.25 * lead(row_cts, 1) over w + 0.5 * lag(row_cts, 12) over w denom
  from net_s window w as (partition by check_name, check_desc, domain order by month_end)),
net_h as (select domain, 'all' site, check_name, check_desc, month_end, x / denom - 1 "check" from net_w where denom is not null and denom <> 0),
heur as (select * from site_h union select * from net_h)
select h.domain, h.site, h.check_name, h.check_desc, h.month_end, h."check", c."check" centroid,
  round(cast(cast((h."check")::double as varchar) as decimal(38,18)), 3)::double - round(cast(cast((c."check")::double as varchar) as decimal(38,18)), 3)::double distance
from heur h join (select * from heur where site = 'all') c
  on h.domain = c.domain and h.check_name = c.check_name and h.month_end = c.month_end and h.check_desc = c.check_desc
