-- Rows per stored status code per source, and how each status set reads the code.
with s as (
  select 'tv' as source, status_code from subscription_tv
  union all select 'broadband', status_code from subscription_broadband
  union all select 'talk', status_code from subscription_talk
)
select source, status_code, count(*) as row_count,
       case when upper(status_code) in ('AC', 'AB', 'PC', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED') then 1 else 0 end as tv_active,
       case when upper(status_code) in ('PO', 'SC', 'TERMINATED', 'CEASED') then 1 else 0 end as tv_churned,
       case when upper(status_code) in ('AC', 'A', 'AB', 'PC', 'BCRQ', 'ACTIVE', 'PENDING_CEASE', 'BLOCKED', 'RI', 'PR', 'FBP', 'FBI', 'R', 'CRQ') then 1 else 0 end as bb_active,
       case when upper(status_code) in ('PO', 'SC', 'TERMINATED', 'CEASED', 'CN') then 1 else 0 end as bb_churned
from s group by source, status_code
