with per_site as (
    select p.site,
           count(distinct l.person_id) as a,
           count(distinct e.person_id) as b,
           count(distinct case when e.person_id is not null then l.person_id end) as c
    from person p
    left join (select distinct person_id from condition_facts
               where lower(condition_type) = 'ehr problem list') l on l.person_id = p.person_id
    left join (select distinct person_id from condition_facts
               where lower(condition_type) = 'ehr encounter diagnosis') e on e.person_id = p.person_id
    group by p.site
), with_total as (
    select * from per_site
    union all select 'total', sum(a), sum(b), sum(c) from per_site
), shares as (
    select site, 'cohort_1_only' as cohort, a - c as value, a + b - c as denominator from with_total
    union all select site, 'cohort_2_only', b - c, a + b - c from with_total
    union all select site, 'combined', c, a + b - c from with_total
    union all select site, 'cohort_1_in_2', c, b from with_total
    union all select site, 'cohort_2_in_1', c, a from with_total
    union all select site, 'cohort_1_denom', a - c, a from with_total
    union all select site, 'cohort_2_denom', b - c, b from with_total
), props as (
    select site, cohort, value, coalesce(value / nullif(denominator, 0), 0) as prop from shares
), summary as (
    select cohort, max(prop) as max_val, min(prop) as min_val, quantile_cont(prop, 0.25) as q1,
           quantile_cont(prop, 0.75) as q3, avg(prop) as mean_val, median(prop) as median_val
    from props where site <> 'total' group by cohort
)
select p.site, 'dcon' as check_type, 'v59' as database_version, 'dcon_problems-encounters' as check_name,
       p.cohort, cast(p.value as bigint) as value, p.prop,
       'dcon_problems-encounters_concordance' as check_name_app,
       s.max_val, s.min_val, s.q1, s.q3, s.mean_val, s.median_val
from props p left join summary s on s.cohort = p.cohort and p.site <> 'total'
