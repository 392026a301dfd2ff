-- Bridging-cohort accounts by the month end of their bridging week.
select distinct account_number, last_day(eow) as event_dt
from bridging_cohort where cohort_2 in (1, 3) and weeks_rel_eoo = 0
