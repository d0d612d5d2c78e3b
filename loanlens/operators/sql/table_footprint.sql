select 'borrowers' as table_name, 'landing' as layer, cast(count(*) as bigint) as row_count, 6 as column_count, cast(count(*) * 6 as bigint) as cell_count from borrowers
union all select 'loans', 'landing', count(*), 10, count(*) * 10 from loans
union all select 'monthly_performance', 'landing', count(*), 19, count(*) * 19 from monthly_performance
union all select 'ecl_lgd_parameters', 'parameters', count(*), 3, count(*) * 3 from ecl_lgd_parameters
union all select 'ecl_ead_parameters', 'parameters', count(*), 3, count(*) * 3 from ecl_ead_parameters
union all select 'ecl_scenario_weights', 'parameters', count(*), 4, count(*) * 4 from ecl_scenario_weights
union all select 'ecl_watchlist', 'parameters', count(*), 1, count(*) * 1 from ecl_watchlist
