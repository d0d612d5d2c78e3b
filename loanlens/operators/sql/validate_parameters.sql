select 'weight_sum' as check_name, 'all' as item, sum(scenario_weight) as value
from ecl_scenario_weights having sum(scenario_weight) is null or abs(sum(scenario_weight) - 1) > 1e-4
union all
select 'lgd_range', product_type, lgd_rate from ecl_lgd_parameters where lgd_rate is null or lgd_rate < 0 or lgd_rate > 1
union all
select 'ccf_range', product_type, ccf_rate from ecl_ead_parameters where ccf_rate is null or ccf_rate < 0 or ccf_rate > 1
