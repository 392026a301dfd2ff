-- Latest version of every subscription per source.
with s as (
  select 'tv' as source, subscription_id, account_number, portfolio_id, effective_from_dt, effective_to_dt, history_order, status_code, catalogue_product_name, catalogue_product_price from subscription_tv
  union all
  select 'broadband', subscription_id, account_number, portfolio_id, effective_from_dt, effective_to_dt, history_order, status_code, catalogue_product_name, catalogue_product_price from subscription_broadband
  union all
  select 'talk', subscription_id, account_number, portfolio_id, effective_from_dt, effective_to_dt, history_order, status_code, catalogue_product_name, catalogue_product_price from subscription_talk
), r as (
  select *, row_number() over (partition by source, subscription_id
      order by effective_from_dt desc nulls last, history_order desc nulls last, effective_to_dt desc nulls last,
               account_number desc nulls last, portfolio_id desc nulls last, status_code desc nulls last,
               catalogue_product_name desc nulls last, catalogue_product_price desc nulls last) as rn
  from s
)
select source, subscription_id, account_number, portfolio_id, effective_from_dt, effective_to_dt, history_order,
       status_code, catalogue_product_name, catalogue_product_price
from r where rn = 1
