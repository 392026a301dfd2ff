-- TV customers by the kinds of contact they had in a month, and how many are gone a month later.
with r as materialized (select distinct account_number, event_dt from ($subscription_revenue_monthly) where source = 'tv'),
contacts as materialized (
  unpivot contact_monthly on ta_calls, platform_calls, service_calls, upgrade_calls, Value_calls, billing_calls, comms_bbcoe_calls, dort_calls,
                rtm_calls, winback_calls, total_calls, ta_web into name contact_type value calls
), months as (
  select last_day(cast(m as date)) as event_dt, last_day(cast(m + interval 1 month as date)) as next
  from generate_series(date '2019-12-01', date '$as_of', interval 1 month) t(m)
), kinds as (select distinct contact_type from (
  select unnest(['ta_calls', 'platform_calls', 'service_calls', 'upgrade_calls', 'Value_calls', 'billing_calls', 'comms_bbcoe_calls', 'dort_calls',
                 'rtm_calls', 'winback_calls', 'total_calls', 'ta_web', 'none']) as contact_type)
), counted as (
  select r.account_number, r.event_dt, contact_type from r join contacts using (account_number, event_dt) where calls > 0 group by all
  union all
  select account_number, event_dt, 'none' from r where not exists (from contacts c where c.account_number = r.account_number and c.event_dt = r.event_dt and calls > 0)
)
select m.event_dt, k.contact_type, count(c.account_number) as accounts, count(c.account_number) filter (n.account_number is null) as left_accounts
from months m cross join kinds k
left join counted c on c.event_dt = m.event_dt and c.contact_type = k.contact_type
left join r n on n.account_number = c.account_number and n.event_dt = m.next
where m.next <= date '$as_of'
group by m.event_dt, k.contact_type
