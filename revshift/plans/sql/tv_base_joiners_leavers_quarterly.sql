-- Pairs joining, leaving and staying in the active base-TV base between quarter ends.
with grid as (
  select cast(ps as date) as period_start,
         cast(date_trunc('quarter', ps) + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 3 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
gk as (select event_dt, row_number() over (order by event_dt) as k from g),
act as (
  select distinct s.account_number, s.portfolio_id, gk.k
  from subscription_tv s join gk
    on gk.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
),
pairs as (
  select coalesce(n.account_number, b.account_number) as account_number, coalesce(n.k, b.k + 1) as k,
         n.k is not null as now_active, b.k is not null as before_active
  from act n full outer join act b
    on n.account_number = b.account_number and n.portfolio_id = b.portfolio_id and n.k = b.k + 1
)
select gk.event_dt,
       count(*) filter (where now_active and not before_active) as joiners,
       count(*) filter (where before_active and not now_active) as leavers,
       count(*) filter (where now_active and before_active) as stayers
from gk left join pairs on pairs.k = gk.k
where gk.k > 1
group by gk.event_dt
