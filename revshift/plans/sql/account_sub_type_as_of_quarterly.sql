-- Account sub-type of each quarterly TV spine row as of its quarter end.
with grid as (
  select cast(ps as date) as period_start,
         cast(date_trunc('quarter', ps) + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 3 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
pairs as (
  select distinct s.account_number, s.portfolio_id
  from subscription_tv s join g
    on g.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
), spine as (select g.event_dt, p.account_number, p.portfolio_id from pairs p cross join g)
select sp.account_number, sp.portfolio_id, sp.event_dt, h.account_sub_type
from spine sp left join account_history h
  on h.account_number = sp.account_number and h.portfolio_id = sp.portfolio_id
 and sp.event_dt >= cast(timezone('UTC', h.effective_from_dt) as date)
 and sp.event_dt < cast(timezone('UTC', h.effective_to_dt) as date)
