-- Subscriptions lost three months after a price rise, and without one.
with r as materialized ($subscription_revenue_monthly),
months as (
  select source, last_day(cast(m as date)) as event_dt, cast(m - interval 1 day as date) as p, last_day(cast(m + interval 3 month as date)) as q
  from generate_series(date '2020-01-01', date '$as_of', interval 1 month) t(m), (values ('tv'), ('broadband'), ('talk')) s(source)
), both_months as (
  select m.source, m.event_dt, b.net_revenue, b.rack_rate - a.rack_rate as more,
         coalesce(a.item = b.item and b.rack_rate > a.rack_rate, false) as rise,
         not exists (from r x where x.source = b.source and x.subscription_id = b.subscription_id and x.event_dt = m.q) as lost
  from months m join r a on a.source = m.source and a.event_dt = m.p
  join r b on b.source = a.source and b.subscription_id = a.subscription_id and b.event_dt = m.event_dt
)
select source, event_dt, count(*) filter (rise) as risen, count(*) filter (rise and lost) as risen_lost,
       count(*) filter (not rise) as others, count(*) filter (not rise and lost) as others_lost,
       cast(coalesce(sum(more) filter (rise and not lost), 0) as decimal(18,2)) as extra_revenue,
       cast(coalesce(sum(net_revenue) filter (rise and lost), 0) as decimal(18,2)) as lost_revenue
from months left join both_months using (source, event_dt)
where q <= date '$as_of'
group by source, event_dt
