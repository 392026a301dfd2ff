-- Accounts that share portfolios, directly or through others, by household.
with recursive s as (
  select account_number, portfolio_id from subscription_tv
  union select account_number, portfolio_id from subscription_broadband
  union select account_number, portfolio_id from subscription_talk
), near as (
  select distinct x.account_number, y.account_number as other
  from s x join s y using (portfolio_id)
), reached as (
  select account_number, other from near
  union
  select r.account_number, n.other from reached r join near n on n.account_number = r.other
), household as (
  select account_number, min(other) as household_id from reached group by account_number
), sizes as (
  select household_id, count(distinct account_number) as accounts, count(distinct portfolio_id) as portfolios
  from household join s using (account_number) group by household_id
)
select account_number, household_id, accounts, portfolios
from household join sizes using (household_id)
