-- Active GBP base-TV versions in force at each month end, the version's last day excluded.
select account_number, portfolio_id, event_dt, subscription_id, history_order, effective_from_dt, effective_to_dt,
       status_code, catalogue_product_name, catalogue_product_price
from subscription_tv, (select distinct last_day(cast(day as date)) as event_dt from generate_series(date '2019-09-01', date '$as_of', interval 1 day) t(day))
where event_dt <= date '$as_of'
  and cast(timezone('UTC', effective_from_dt) as date) <= event_dt and event_dt < cast(timezone('UTC', effective_to_dt) as date)
  and currency_code = 'GBP' and sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
  and status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
