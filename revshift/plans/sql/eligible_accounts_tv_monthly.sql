-- Pairs with an active GBP base-TV version covering a month end, version end day excluded.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of')
select distinct s.account_number, s.portfolio_id
from subscription_tv s join g
  on g.event_dt >= cast(timezone('UTC', s.effective_from_dt) as date)
 and g.event_dt < cast(timezone('UTC', s.effective_to_dt) as date)
where s.status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
  and s.sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
  and s.currency_code = 'GBP'
  and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
