-- Agreements starting within a month and still in force at its end.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2018-10-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
ag as (
  select id, subscription_id, cast(timezone('UTC', start_dt) as date) as contract_start_date,
         coalesce(cast(timezone('UTC', end_dt) as date), cast(timezone('UTC', calculated_minimum_term_end_dt) as date)) as contract_end_date
  from agreement_item where minimum_term_months > 0
)
select ag.id, ag.subscription_id, g.period_start, g.event_dt, ag.contract_start_date, ag.contract_end_date
from ag join g on g.period_start <= ag.contract_start_date and ag.contract_start_date <= g.event_dt
              and g.event_dt < ag.contract_end_date
