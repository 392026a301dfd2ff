-- Broadband and talk revenue after wholesale line rental, by the technology of each customer's fastest line.
with r as materialized ($subscription_revenue_monthly),
rates as (
  select *, upper(bb_tech_category) as tech, row_number() over (
    partition by entitlement, effective_month order by rate desc nulls last, speed desc nulls last, upper(bb_tech_category) desc nulls last) as n
  from product_rate_map
), lines as (
  select r.*, coalesce(rates.rate, 0) as line_rental, tech, row_number() over (
    partition by account_number, event_dt order by tech is null, speed desc nulls last, tech desc) as fastest
  from r left join rates on entitlement = item and effective_month = event_dt and n = 1
  where source <> 'tv'
), accounts as (
  select event_dt, coalesce(max(tech) filter (fastest = 1), 'NONE') as technology, sum(net_revenue) as net_revenue, sum(line_rental) as line_rental
  from lines group by account_number, event_dt
)
select event_dt, technology, count(*) as accounts, cast(sum(net_revenue) as decimal(18,2)) as net_revenue, cast(sum(line_rental) as decimal(18,2)) as line_rental,
       cast(sum(net_revenue - line_rental) as decimal(18,2)) as margin, count(*) filter (net_revenue < line_rental) as losing_accounts,
       cast(coalesce(sum(net_revenue - line_rental) filter (net_revenue < line_rental), 0) as decimal(18,2)) as loss
from accounts group by event_dt, technology
