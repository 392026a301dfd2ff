-- Customers by their TV package at two neighbouring month ends, with their TV revenue at both.
with r as materialized ($subscription_revenue_monthly),
months as (
  select last_day(cast(m as date)) as event_dt from generate_series(date '2019-12-01', date '$as_of', interval 1 month) t(m)
), newest as (
  select distinct on (account_number, event_dt) account_number, event_dt, account_type, catalogue_product_name
  from subscription_tv join months on cast(timezone('UTC', effective_from_dt) as date) <= event_dt and event_dt < cast(timezone('UTC', effective_to_dt) as date)
  where currency_code = 'GBP' and sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK') and status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
  order by account_number, event_dt, subscription_created_dt desc nulls last, history_order desc nulls last, effective_from_dt desc, effective_to_dt desc,
           account_type desc nulls last, catalogue_product_name desc nulls last
), packages as materialized (
  select account_number, event_dt, coalesce(tv_bundle_category, 'Unnamed') as package
  from newest n join $tv_bundle_category c on c.account_type is not distinct from n.account_type and c.catalogue_product_name is not distinct from n.catalogue_product_name
), moves as (
  select account_number, event_dt from packages union select account_number, last_day(event_dt + 1) from packages
), earned as materialized (
  select account_number, event_dt, sum(net_revenue) as net_revenue from r where source = 'tv' group by all
)
select m.event_dt, coalesce(a.package, 'None') as from_package, coalesce(b.package, 'None') as to_package, count(*) as accounts,
       cast(coalesce(sum(x.net_revenue), 0) as decimal(18,2)) as revenue_before, cast(coalesce(sum(y.net_revenue), 0) as decimal(18,2)) as revenue_after
from moves m
left join packages a on a.account_number = m.account_number and last_day(a.event_dt + 1) = m.event_dt
left join packages b on b.account_number = m.account_number and b.event_dt = m.event_dt
left join earned x on x.account_number = m.account_number and last_day(x.event_dt + 1) = m.event_dt
left join earned y on y.account_number = m.account_number and y.event_dt = m.event_dt
where m.event_dt between date '2020-01-31' and date '$as_of'
group by all
