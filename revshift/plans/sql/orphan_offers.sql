-- Offers whose account, portfolio and subscription match no subscription row.
select o.account_number, o.portfolio_id, o.subscription_id, o.offer_detail_id, o.effective_from_dt, o.effective_to_dt, o.discount_value
from offer_history o
where not exists (select 1 from subscription_tv s where s.account_number = o.account_number and s.portfolio_id = o.portfolio_id and s.subscription_id = o.subscription_id)
  and not exists (select 1 from subscription_broadband s where s.account_number = o.account_number and s.portfolio_id = o.portfolio_id and s.subscription_id = o.subscription_id)
  and not exists (select 1 from subscription_talk s where s.account_number = o.account_number and s.portfolio_id = o.portfolio_id and s.subscription_id = o.subscription_id)
