with loans_d as (select distinct * from loans)
select product_type, score_band, cast(count(*) as bigint) as loan_count,
       cast(sum(principal_amount) as decimal(22, 2)) as origination_volume
from loans_d group by all
