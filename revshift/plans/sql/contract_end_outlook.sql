-- Subscriptions leaving their minimum term in each coming month, as of the run date.
with ag as (
  select subscription_id, cast(timezone('UTC', start_dt) as date) as contract_start_date,
         coalesce(cast(timezone('UTC', end_dt) as date), cast(timezone('UTC', calculated_minimum_term_end_dt) as date)) as contract_end_date
  from agreement_item where minimum_term_months > 0
), per_sub as (
  select subscription_id, max(contract_end_date) as term_end
  from ag where contract_start_date <= date '$as_of' and date '$as_of' < contract_end_date
  group by subscription_id
)
select last_day(term_end) as contract_end_month, count(*) as subscriptions from per_sub group by 1
