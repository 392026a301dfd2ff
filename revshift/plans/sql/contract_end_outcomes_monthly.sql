-- Subscriptions whose contract ended in a month, by what became of them three months later.
with r as materialized ($subscription_revenue_monthly),
terms as (
  select subscription_id, cast(timezone('UTC', start_dt) as date) as first_day, cast(timezone('UTC', coalesce(end_dt, calculated_minimum_term_end_dt)) as date) as end_day
  from agreement_item where minimum_term_months > 0
), months as (
  select source, outcome, last_day(cast(m as date)) as event_dt, cast(m - interval 1 day as date) as p, last_day(cast(m + interval 3 month as date)) as q
  from generate_series(date '2020-01-01', date '$as_of', interval 1 month) t(m), (values ('tv'), ('broadband'), ('talk')) s(source), (values ('left'), ('renewed'), ('no contract')) o(outcome)
), ended as (
  select r.source, r.subscription_id, r.event_dt as p, r.net_revenue
  from r join terms t on t.subscription_id = r.subscription_id and first_day <= r.event_dt and r.event_dt < end_day
  group by all having max(end_day) <= last_day(r.event_dt + 1)
), outcomes as (
  select e.source, e.p, e.net_revenue as old, r.net_revenue as new,
         case when r.event_dt is null then 'left'
              when exists (from terms t where t.subscription_id = r.subscription_id and first_day <= r.event_dt and r.event_dt < end_day) then 'renewed'
              else 'no contract' end as outcome
  from ended e left join r on r.source = e.source and r.subscription_id = e.subscription_id and r.event_dt = last_day(cast(e.p + 1 + interval 3 month as date))
)
select source, event_dt, outcome, count(old) as subscriptions,
       cast(coalesce(sum(old), 0) as decimal(18,2)) as revenue_before, cast(coalesce(sum(new), 0) as decimal(18,2)) as revenue_after
from months left join outcomes using (source, p, outcome)
where q <= date '$as_of'
group by source, event_dt, outcome
