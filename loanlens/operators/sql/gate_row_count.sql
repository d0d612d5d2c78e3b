select cast(count(distinct loan_id) as bigint) as row_count, cast(20000 as bigint) as low, cast(120000 as bigint) as high,
       count(distinct loan_id) between 20000 and 120000 as passed, 'warn' as severity
from loans
