-- Monthly customer attributes on the monthly broadband spine.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2018-10-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
pairs as (
  select distinct s.account_number, s.portfolio_id
  from subscription_broadband s join g
    on g.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'A', 'AB', 'PC', 'BCRQ', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type = 'Broadband DSL Line'
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
), spine as (select g.period_start, g.event_dt, p.account_number, p.portfolio_id from pairs p cross join g)
select sp.account_number, sp.portfolio_id, sp.event_dt, c.customer_affluence, c.customer_income_band,
       c.customer_age_band, c.comms_bb_tenure_latest, c.tv_tenure_latest, c.customer_product_holding_type,
       c.comms_bb_current_hub_type
from spine sp left join customer_monthly c on c.account_number = sp.account_number and c.event_dt = sp.event_dt
