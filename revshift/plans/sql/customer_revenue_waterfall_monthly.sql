-- Each source's monthly change in revenue, by what happened to its subscriptions.
with r as materialized ($subscription_revenue_monthly),
months as (
  select source, last_day(cast(m as date)) as event_dt, cast(m - interval 1 day as date) as p
  from generate_series(date '2020-01-01', date '$as_of', interval 1 month) t(m), (values ('tv'), ('broadband'), ('talk')) s(source)
), moves as (
  select m.source, m.event_dt, old.net_revenue as opening, new.net_revenue as closing,
         old.rack_rate as old_rate, new.rack_rate as new_rate, old.discount as old_discount, new.discount as new_discount,
         exists (from r x where x.event_dt = m.p and x.account_number = new.account_number) as was_customer,
         exists (from r x where x.event_dt = m.event_dt and x.account_number = old.account_number) as is_customer
  from months m join (
    select coalesce(a.source, b.source) as source, coalesce(last_day(a.event_dt + interval 1 day), b.event_dt) as event_dt, a as old, b as new
    from r a full join r b on a.source = b.source and a.subscription_id = b.subscription_id and b.event_dt = last_day(a.event_dt + interval 1 day)
  ) both_months using (source, event_dt)
)
select source, event_dt,
       cast(coalesce(sum(opening), 0) as decimal(18,2)) as opening_revenue,
       cast(coalesce(sum(closing) filter (opening is null and not was_customer), 0) as decimal(18,2)) as new_customer,
       cast(coalesce(sum(closing) filter (opening is null and was_customer), 0) as decimal(18,2)) as added,
       cast(coalesce(-sum(opening) filter (closing is null and not is_customer), 0) as decimal(18,2)) as left_customer,
       cast(coalesce(-sum(opening) filter (closing is null and is_customer), 0) as decimal(18,2)) as dropped,
       cast(coalesce(sum(new_rate - old_rate), 0) as decimal(18,2)) as price_change,
       cast(coalesce(sum(new_discount - old_discount), 0) as decimal(18,2)) as discount_change,
       cast(coalesce(sum(closing), 0) as decimal(18,2)) as closing_revenue
from months left join moves using (source, event_dt)
where event_dt <= date '$as_of'
group by source, event_dt
