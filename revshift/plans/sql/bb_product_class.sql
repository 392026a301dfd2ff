-- Product of each distinct broadband and talk catalogue combination.
with d as (
  select sub_type, catalogue_product_name from subscription_broadband
  union
  select sub_type, catalogue_product_name from subscription_talk
)
select sub_type, catalogue_product_name,
       case when sub_type = 'Broadband DSL Line' then 'BB'
            when sub_type = 'BBBOOST' and catalogue_product_name = 'Orbit Broadband Boost' then 'Boost'
            when sub_type = 'ORBIT TALK SELECT' then 'Talk'
            when sub_type = 'ORBIT TALK LINE RENTAL' then 'LR'
       end as product
from d
