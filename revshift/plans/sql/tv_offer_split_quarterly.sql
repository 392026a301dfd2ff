-- Discounts live at each quarter end split into in-contract and other offers.
with grid as (
  select cast(ps as date) as period_start,
         cast(date_trunc('quarter', ps) + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 3 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
o as (
  select o.account_number, o.portfolio_id, o.subscription_id, g.event_dt, o.in_contract_offer_flag,
         round(-coalesce(o.discount_value, 0), 2) as v
  from offer_history o join g
    on g.event_dt >= cast(timezone('UTC', o.effective_from_dt) as date)
   and g.event_dt < cast(timezone('UTC', o.effective_to_dt) as date)
  where o.discount_type <> 'PRICE PROTECTION' and o.active_flag
)
select account_number, portfolio_id, subscription_id, event_dt,
       cast(sum(case when in_contract_offer_flag = true then v else 0 end) as decimal(18,2)) as in_contract_discount,
       cast(sum(case when in_contract_offer_flag = true then 0 else v end) as decimal(18,2)) as software_offer,
       count(*) as offer_rows
from o group by account_number, portfolio_id, subscription_id, event_dt
