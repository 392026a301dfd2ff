-- Discounts in force at the last month end by the month they end, and the part that no contract binds by then.
with r as materialized ($subscription_revenue_monthly),
offers as (
  select *, cast(timezone('UTC', effective_to_dt) as date) as ends from offer_history
  where active_flag and discount_type <> 'PRICE PROTECTION'
), taken as (
  select r.source, o.*, exists (
    from agreement_item a where a.subscription_id = o.subscription_id and a.minimum_term_months > 0
      and cast(timezone('UTC', a.start_dt) as date) <= o.ends
      and o.ends < cast(timezone('UTC', coalesce(a.end_dt, a.calculated_minimum_term_end_dt)) as date)) as bound
  from r join offers o using (account_number, portfolio_id, subscription_id)
  where r.event_dt = cast(date_trunc('month', date '$as_of' + 1) as date) - 1
    and cast(timezone('UTC', o.effective_from_dt) as date) <= r.event_dt and r.event_dt < o.ends
)
select source, last_day(ends) as end_month, count(*) as offers, count(distinct subscription_id) as subscriptions,
       cast(sum(coalesce(discount_value, 0)) as decimal(18,2)) as discount_ending,
       cast(coalesce(sum(coalesce(discount_value, 0)) filter (not bound), 0) as decimal(18,2)) as free_to_leave
from taken group by source, last_day(ends)
