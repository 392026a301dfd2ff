-- Opening and closing customers and revenue of each month, by the customer's segment at its end.
with r as materialized ($subscription_revenue_monthly),
ends as (
  select account_number, event_dt, net_revenue, true as closing from r
  union all
  select account_number, last_day(event_dt + 1), net_revenue, false from r
), accounts as (
  select account_number, event_dt, count(*) filter (not closing) > 0 as opened, count(*) filter (closing) > 0 as closed,
         coalesce(sum(net_revenue) filter (not closing), 0) as opening, coalesce(sum(net_revenue) filter (closing), 0) as closing
  from ends where event_dt between date '2020-01-31' and date '$as_of' group by account_number, event_dt
), known as (
  unpivot (select account_number, event_dt, customer_affluence, customer_income_band, customer_age_band from customer_monthly)
  on customer_affluence, customer_income_band, customer_age_band into name attribute value segment
), kinds as (from (values ('customer_affluence'), ('customer_income_band'), ('customer_age_band')) t(attribute)),
placed as (
  select a.*, kinds.attribute, arg_max(segment, k.event_dt) as segment
  from accounts a cross join kinds left join known k on k.account_number = a.account_number and k.attribute = kinds.attribute and k.event_dt <= a.event_dt
  group by all
)
select event_dt, attribute, segment, count(*) filter (opened) as opening_accounts, count(*) filter (closed) as closing_accounts,
       cast(sum(opening) as decimal(18,2)) as opening_revenue, cast(sum(closing) as decimal(18,2)) as closing_revenue, cast(sum(closing - opening) as decimal(18,2)) as revenue_change
from placed group by event_dt, attribute, segment
