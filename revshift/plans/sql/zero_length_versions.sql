-- Subscription versions that open and close on the same UTC day.
with s as (
  select 'tv' as source, account_number, portfolio_id, subscription_id, history_order, effective_from_dt, effective_to_dt, status_code from subscription_tv
  union all
  select 'broadband', account_number, portfolio_id, subscription_id, history_order, effective_from_dt, effective_to_dt, status_code from subscription_broadband
  union all
  select 'talk', account_number, portfolio_id, subscription_id, history_order, effective_from_dt, effective_to_dt, status_code from subscription_talk
)
select * from s
where cast(timezone('UTC', effective_from_dt) as date) = cast(timezone('UTC', effective_to_dt) as date)
