-- Monthly contact counters and routes on the monthly TV spine.
with grid as (
  select cast(ps as date) as period_start, last_day(cast(ps as date)) as event_dt
  from generate_series(date '2019-09-01', date '$as_of', interval 1 month) t(ps)
), g as (select * from grid where event_dt <= date '$as_of'),
pairs as (
  select distinct s.account_number, s.portfolio_id
  from subscription_tv s join g
    on g.event_dt >= cast(timezone('UTC', s.effective_from_dt) as date)
   and g.event_dt < cast(timezone('UTC', s.effective_to_dt) as date)
  where s.status_code in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED')
    and s.sub_type in ('DTV Primary Viewing', 'SOIP BASEPACK')
    and s.currency_code = 'GBP'
    and cast(timezone('UTC', s.effective_from_dt) as date) <> cast(timezone('UTC', s.effective_to_dt) as date)
), spine as (select g.event_dt, p.account_number, p.portfolio_id from pairs p cross join g)
select sp.account_number, sp.portfolio_id, sp.event_dt, c.tv_latest_order_rtm_1, c.tv_latest_acquisition_rtm_1,
       c.ta_calls, c.platform_calls, c.service_calls, c.upgrade_calls, c.Value_calls, c.billing_calls,
       c.comms_bbcoe_calls, c.dort_calls, c.rtm_calls, c.winback_calls, c.total_calls, c.ta_web
from spine sp left join contact_monthly c on c.account_number = sp.account_number and c.event_dt = sp.event_dt
