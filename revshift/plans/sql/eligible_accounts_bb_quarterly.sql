-- Pairs with an active GBP broadband line covering a quarter end.
with grid as (
  select cast(ps as date) as period_start, cast(date_trunc('quarter', ps) + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2018-10-01', date '$as_of', interval 3 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of')
select distinct s.account_number, s.portfolio_id
from subscription_broadband s join g
  on g.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
where s.status_code in ('AC', 'A', 'AB', 'PC', 'BCRQ', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
  and s.sub_type = 'Broadband DSL Line'
  and s.currency_code = 'GBP'
  and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
