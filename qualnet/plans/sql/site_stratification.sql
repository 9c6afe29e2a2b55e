with s as (select site, count(distinct person_id) n from condition_facts group by site),
t as (select count(distinct person_id) total from condition_facts)
select site, case when n between 1 and 10 then null else n end n, round(cast(cast((100.0 * n / total)::double as varchar) as decimal(38,18)), 1)::double pct from s cross join t
