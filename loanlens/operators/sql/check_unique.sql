select 'borrowers' as table_name, borrower_id as key_value, cast(count(*) as bigint) as row_count
from borrowers group by all having count(*) > 1
union all
select 'loans', loan_id, cast(count(*) as bigint) from loans group by all having count(*) > 1
union all
select 'monthly_performance', loan_id || '|' || cast(period as varchar), cast(count(*) as bigint)
from monthly_performance group by all having count(*) > 1
