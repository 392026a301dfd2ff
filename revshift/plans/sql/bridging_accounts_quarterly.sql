-- Bridging-cohort accounts by the quarter end of their bridging week.
select distinct account_number, cast(date_trunc('quarter', eow) + interval 3 month - interval 1 day as date) as event_dt
from bridging_cohort where cohort_2 in (1, 3) and weeks_rel_eoo = 0
