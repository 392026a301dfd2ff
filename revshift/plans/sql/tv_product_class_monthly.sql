-- Sub-product and product of each distinct TV catalogue combination (monthly rule list).
with d as (select distinct sub_type, catalogue_product_name, entitlement from subscription_tv),
c as (
  select sub_type, catalogue_product_name, entitlement,
       case when lower(sub_type) in ('dtv primary viewing', 'soip basepack') then 'Base TV'
            when sub_type = 'DTV HD' then 'DTV HD'
            when sub_type = 'HD Pack' then 'HD Pack'
            when lower(catalogue_product_name) like '%multiscreen%' or lower(catalogue_product_name) like '%whole home%' then 'Whole Home/MS'
            when lower(sub_type) like '%box_sets%' then 'Boxsets'
            when lower(catalogue_product_name) in ('disney+', 'disney+ (legacy)') then 'Disney+'
            when lower(sub_type) in ('bt sport', 'btsport') or lower(entitlement) like '%tnt sport%' or lower(catalogue_product_name) like '%tnt sport%' then 'BT Sports'
            when lower(sub_type) like '%kids%' then 'Kids'
            when lower(catalogue_product_name) in ('netflix basic', 'netflix standard', 'netflix premium') then 'Netflix'
            when lower(catalogue_product_name) = 'ultimate tv add on' then 'Ultimate TV Add On'
            when lower(catalogue_product_name) like '%orbit go%' then 'SGE'
            when lower(catalogue_product_name) like '%ultimate on demand%' then 'UoD'
            when lower(sub_type) = 'cinema' then 'Cinema'
            when lower(sub_type) = 'sports' then 'Sports'
            when lower(sub_type) like '%uhd%' then 'UHD'
       end as sub_product
  from d
)
select sub_type, catalogue_product_name, entitlement, sub_product,
       case when sub_product in ('DTV HD', 'HD Pack') then 'HD'
            when sub_product = 'Ultimate TV Add On' then 'Netflix'
            else sub_product end as product
from c
