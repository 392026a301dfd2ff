-- Agreements whose subscription appears in no subscription table.
select a.id, a.subscription_id, a.start_dt, a.minimum_term_months
from agreement_item a
where not exists (select 1 from subscription_tv s where s.subscription_id = a.subscription_id)
  and not exists (select 1 from subscription_broadband s where s.subscription_id = a.subscription_id)
  and not exists (select 1 from subscription_talk s where s.subscription_id = a.subscription_id)
