-- Active broadband line pairs at each month end.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2018-10-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
act as (
  select distinct s.account_number, s.portfolio_id, g.event_dt
  from subscription_broadband s join g
    on g.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'A', 'AB', 'PC', 'BCRQ', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type = 'Broadband DSL Line'
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
)
select g.event_dt, count(act.account_number) as active_pairs
from g left join act on act.event_dt = g.event_dt group by g.event_dt
