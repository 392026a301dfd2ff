-- Expected revenue of the next twelve months from the subscriptions held at the last month end.
with r as materialized ($subscription_revenue_monthly),
m as (select cast(date_trunc('month', date '$as_of' + 1) as date) - 1 as today),
sources as (from (values ('tv'), ('broadband'), ('talk')) s(source)),
rates as (
  select a.source, avg(case when exists (from r b where b.source = a.source and b.subscription_id = a.subscription_id and b.event_dt = last_day(a.event_dt + 1)) then 0.0 else 1.0 end) as leave_rate
  from r a, m where a.event_dt < today and a.event_dt >= last_day(cast(today - interval 12 month as date)) group by a.source
), held as (
  select source, count(*) as subscriptions, sum(rack_rate) as rack from r, m where event_dt = today group by source
), steps as (
  select source, step, last_day(cast(today + 1 + to_months(cast(step as int) - 1) as date)) as event_dt from sources, m, range(1, 13) t(step)
), discounts as (
  select source, s.step, sum(round(-coalesce(discount_value, 0), 2)) as discount
  from r join m on r.event_dt = today join offer_history o using (account_number, portfolio_id, subscription_id) join steps s using (source)
  where active_flag and discount_type <> 'PRICE PROTECTION' and cast(timezone('UTC', o.effective_from_dt) as date) <= today
    and cast(timezone('UTC', o.effective_to_dt) as date) > today and cast(timezone('UTC', o.effective_to_dt) as date) > s.event_dt
  group by source, s.step
), whole as (
  select source, event_dt, coalesce(leave_rate, 0) as leave_rate, (1 - coalesce(leave_rate, 0)) ** step as s,
         coalesce(subscriptions, 0) as subscriptions, cast(coalesce(rack, 0) as double) as rack, cast(coalesce(discount, 0) as double) as discount
  from steps left join rates using (source) left join held using (source) left join discounts using (source, step)
)
select source, event_dt, cast(leave_rate as double) as leave_rate, s * subscriptions as subscriptions, s * rack as rack_revenue, s * discount as discount, s * (rack + discount) as expected_revenue
from whole
