-- Portfolios seen with two or more accounts across the subscription tables.
with s as (
  select portfolio_id, account_number from subscription_tv
  union all select portfolio_id, account_number from subscription_broadband
  union all select portfolio_id, account_number from subscription_talk
)
select portfolio_id, count(distinct account_number) as accounts, count(*) as row_count
from s group by portfolio_id having count(distinct account_number) >= 2
