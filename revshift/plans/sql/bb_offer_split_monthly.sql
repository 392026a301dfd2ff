-- Discounts live at each month end split into TV-funded, in-contract and other offers.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2018-10-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
funded as (select distinct cast(offer_id as varchar) as funded_id from funded_offer),
o as (
  select o.account_number, o.portfolio_id, o.subscription_id, g.event_dt, o.in_contract_offer_flag,
         f.funded_id is not null as is_funded, round(-coalesce(o.discount_value, 0), 2) as v
  from offer_history o join g
    on g.event_dt >= cast(timezone('UTC', o.effective_from_dt) as date)
   and g.event_dt < cast(timezone('UTC', o.effective_to_dt) as date)
  left join funded f on o.offer_detail_id = f.funded_id
  where o.discount_type <> 'PRICE PROTECTION' and o.active_flag
)
select account_number, portfolio_id, subscription_id, event_dt,
       cast(sum(case when is_funded then v else 0 end) as decimal(18,2)) as tvfbbo,
       cast(sum(case when not is_funded and in_contract_offer_flag = true then v else 0 end) as decimal(18,2)) as in_contract_discount,
       cast(sum(case when not is_funded and in_contract_offer_flag is not true then v else 0 end) as decimal(18,2)) as software_offer,
       count(*) as offer_rows
from o group by account_number, portfolio_id, subscription_id, event_dt
