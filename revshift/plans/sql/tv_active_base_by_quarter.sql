-- Active base-TV pairs and accounts at each quarter end.
with grid as (
  select cast(ps as date) as period_start,
         cast(date_trunc('quarter', ps) + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 3 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
act as (
  select distinct s.account_number, s.portfolio_id, g.event_dt
  from subscription_tv s join g
    on g.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
)
select g.event_dt, count(act.account_number) as active_pairs, count(distinct act.account_number) as active_accounts
from g left join act on act.event_dt = g.event_dt group by g.event_dt
