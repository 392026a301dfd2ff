-- Consecutive versions of one subscription that overlap or leave a gap.
with s as (
  select 'tv' as source, subscription_id, effective_from_dt, effective_to_dt, history_order from (select distinct * from subscription_tv)
  union all
  select 'broadband', subscription_id, effective_from_dt, effective_to_dt, history_order from (select distinct * from subscription_broadband)
  union all
  select 'talk', subscription_id, effective_from_dt, effective_to_dt, history_order from (select distinct * from subscription_talk)
), p as (
  select source, subscription_id,
         effective_from_dt as prev_effective_from_dt, effective_to_dt as prev_effective_to_dt,
         lead(effective_from_dt) over w as next_effective_from_dt,
         lead(effective_to_dt) over w as next_effective_to_dt
  from s
  window w as (partition by source, subscription_id
               order by effective_from_dt, history_order nulls first, effective_to_dt)
)
select source, subscription_id, prev_effective_from_dt, prev_effective_to_dt, next_effective_from_dt, next_effective_to_dt,
       case when next_effective_from_dt < prev_effective_to_dt then 'overlap' else 'gap' end as kind
from p
where next_effective_from_dt is not null and next_effective_from_dt <> prev_effective_to_dt
