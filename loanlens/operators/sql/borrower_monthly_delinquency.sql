with loans_d as (select distinct * from loans),
panel_d as (select distinct * from monthly_performance),
pay as (
    select p.loan_id, p.period as months_on_book, p.report_month, p.product_type,
           l.borrower_id, l.score_band, l.origination_month, l.credit_limit, l.principal_amount,
           l.interest_rate, l.term_months, l.product_type as loan_product_type,
           p.beginning_balance, p.draw_amount, p.scheduled_payment, p.actual_payment,
           p.principal_paid, p.interest_paid, p.interest_charged, p.ending_balance,
           p.principal_writeoff, p.recovery_amount, p.utilization_rate,
           p.delinquency_bucket, p.loan_status, p.is_prepayment
    from panel_d p join loans_d l on p.loan_id = l.loan_id
),
m as (
    select borrower_id, report_month, max(case delinquency_bucket when 'dpd_30' then 1 when 'dpd_60' then 2
             when 'dpd_90_plus' then 3 when 'default' then 4 else 0 end) as worst_severity, count(distinct loan_id) as loan_count
    from pay group by borrower_id, report_month
)
select borrower_id, report_month,
       case worst_severity when 1 then 'dpd_30' when 2 then 'dpd_60' when 3 then 'dpd_90_plus'
            when 4 then 'default' else 'current' end as worst_bucket,
       cast(worst_severity as integer) as worst_severity, cast(loan_count as bigint) as loan_count
from m
