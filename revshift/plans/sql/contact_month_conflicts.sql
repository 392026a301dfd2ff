-- Account-months with conflicting contact rows or a date that is not a month end.
with k as (
  select account_number, event_dt, count(*) as row_count
  from contact_monthly group by account_number, event_dt
), v as (
  select account_number, event_dt, count(*) as variants from (select distinct * from contact_monthly) group by account_number, event_dt
)
select k.account_number, k.event_dt, k.row_count, v.variants, k.event_dt = last_day(k.event_dt) as month_end
from k join v using (account_number, event_dt)
where v.variants >= 2 or k.event_dt <> last_day(k.event_dt)
