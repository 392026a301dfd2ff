-- Customers and revenue that remain of each quarter's newcomers.
with r as materialized ($subscription_revenue_monthly),
quarters as (select distinct event_dt from r where month(event_dt) % 3 = 0),
joined as (select account_number, min(event_dt) as cohort from r join quarters using (event_dt) group by account_number),
ends as (
  select cast(m + interval 3 month - interval 1 day as date) as event_dt
  from generate_series(date '2019-10-01', date '$as_of', interval 3 month) t(m)
), cells as (
  select cohort, ends.event_dt, count(distinct r.account_number) as accounts, coalesce(sum(net_revenue), 0) as net_revenue
  from joined join ends on ends.event_dt between cohort and date '$as_of'
  left join r on r.account_number = joined.account_number and r.event_dt = ends.event_dt
  group by cohort, ends.event_dt
)
select cohort, c.event_dt, c.accounts, cast(c.net_revenue as decimal(18,2)) as net_revenue,
       c.accounts / f.accounts as account_retention,
       cast(c.net_revenue as double) / nullif(cast(f.net_revenue as double), 0) as revenue_retention
from cells c join (from cells where cohort = event_dt) f using (cohort)
