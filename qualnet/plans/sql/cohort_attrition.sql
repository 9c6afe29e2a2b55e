with p as (select distinct person_id from person),
pf as (select person_id, max(case when condition_concept_id <> 0 then 1 else 0 end) mapped,
    max(case when condition_concept_id <> 0 and condition_start_date >= date '2020-01-01' then 1 else 0 end) recent
  from condition_facts group by person_id),
c as (select count(*) s1, count(pf.person_id) s2, count(*) filter (where pf.mapped = 1) s3, count(*) filter (where pf.recent = 1) s4
  from p left join pf on p.person_id = pf.person_id),
st as (select 1 step, 'all persons' label, s1 n from c union all select 2, 'with a condition', s2 from c
  union all select 3, 'with a mapped condition', s3 from c union all select 4, 'mapped condition since 2020', s4 from c)
select step, label, case when n between 1 and 10 then null else n end n,
  round(cast(cast((100.0 * n / lag(n) over (order by step))::double as varchar) as decimal(38,18)), 1)::double pct_prior from st
