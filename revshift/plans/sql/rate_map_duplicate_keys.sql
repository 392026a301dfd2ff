-- Entitlement-months held more than once in the rate map.
select entitlement, effective_month, count(*) as row_count, count(distinct rate) as distinct_rates,
       min(rate) as min_rate, max(rate) as max_rate
from product_rate_map group by entitlement, effective_month having count(*) >= 2
