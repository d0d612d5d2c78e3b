with panel_d as (select distinct * from monthly_performance)
select loan_id, cast(period as integer) as period,
       cast(ending_balance - (beginning_balance + draw_amount + interest_charged - interest_paid - principal_paid - principal_writeoff) as decimal(14, 2)) as difference
from panel_d
where ending_balance - (beginning_balance + draw_amount + interest_charged - interest_paid - principal_paid - principal_writeoff) <> 0
