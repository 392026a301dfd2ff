-- Rack rate, discounts and net revenue of every TV version at each quarter end, before dedupe.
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
), spine as (select g.event_dt, p.account_number, p.portfolio_id from pairs p cross join g),
v as (
  select sp.account_number, sp.portfolio_id, sp.event_dt, s.subscription_id, s.effective_from_dt,
         s.status_code, s.catalogue_product_price
  from spine sp join subscription_tv s
    on s.account_number = sp.account_number and s.portfolio_id = sp.portfolio_id
   and sp.event_dt between cast(timezone('UTC', s.effective_from_dt) as date) and cast(timezone('UTC', s.effective_to_dt) as date)
   and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
),
o as (
  select o.account_number, o.portfolio_id, o.subscription_id, g.event_dt, o.in_contract_offer_flag,
         round(-coalesce(o.discount_value, 0), 2) as val
  from offer_history o join g
    on g.event_dt >= cast(timezone('UTC', o.effective_from_dt) as date)
   and g.event_dt < cast(timezone('UTC', o.effective_to_dt) as date)
  where o.discount_type <> 'PRICE PROTECTION' and o.active_flag
),
split as (
  select account_number, portfolio_id, subscription_id, event_dt,
         sum(case when in_contract_offer_flag = true then val else 0 end) as ic,
         sum(case when in_contract_offer_flag = true then 0 else val end) as sw
  from o group by all
),
x as (
  select v.*, upper(v.status_code) in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED') as act, split.ic, split.sw
  from v left join split using (account_number, portfolio_id, subscription_id, event_dt)
)
select account_number, portfolio_id, event_dt, subscription_id, effective_from_dt,
       case when act then 1 else 0 end as active_flag,
       cast(case when act then coalesce(catalogue_product_price, 0) else 0 end as decimal(18,2)) as rack_rate,
       cast(case when act then coalesce(ic, 0) else 0 end as decimal(18,2)) as in_contract_discount,
       cast(case when act then coalesce(sw, 0) else 0 end as decimal(18,2)) as software_offer,
       cast(case when act then coalesce(catalogue_product_price, 0) + coalesce(ic, 0) + coalesce(sw, 0) else 0 end as decimal(18,2)) as net_revenue
from x
