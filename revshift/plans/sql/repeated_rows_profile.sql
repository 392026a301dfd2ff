-- Rows and distinct rows of every source table.
select 'subscription_tv' as table_name, (select count(*) from subscription_tv) as row_count, (select count(*) from (select distinct * from subscription_tv)) as distinct_rows
union all
select 'subscription_broadband' as table_name, (select count(*) from subscription_broadband) as row_count, (select count(*) from (select distinct * from subscription_broadband)) as distinct_rows
union all
select 'subscription_talk' as table_name, (select count(*) from subscription_talk) as row_count, (select count(*) from (select distinct * from subscription_talk)) as distinct_rows
union all
select 'agreement_item' as table_name, (select count(*) from agreement_item) as row_count, (select count(*) from (select distinct * from agreement_item)) as distinct_rows
union all
select 'offer_history' as table_name, (select count(*) from offer_history) as row_count, (select count(*) from (select distinct * from offer_history)) as distinct_rows
union all
select 'account_history' as table_name, (select count(*) from account_history) as row_count, (select count(*) from (select distinct * from account_history)) as distinct_rows
union all
select 'contact_monthly' as table_name, (select count(*) from contact_monthly) as row_count, (select count(*) from (select distinct * from contact_monthly)) as distinct_rows
union all
select 'customer_monthly' as table_name, (select count(*) from customer_monthly) as row_count, (select count(*) from (select distinct * from customer_monthly)) as distinct_rows
union all
select 'bridging_cohort' as table_name, (select count(*) from bridging_cohort) as row_count, (select count(*) from (select distinct * from bridging_cohort)) as distinct_rows
union all
select 'product_rate_map' as table_name, (select count(*) from product_rate_map) as row_count, (select count(*) from (select distinct * from product_rate_map)) as distinct_rows
union all
select 'funded_offer' as table_name, (select count(*) from funded_offer) as row_count, (select count(*) from (select distinct * from funded_offer)) as distinct_rows
