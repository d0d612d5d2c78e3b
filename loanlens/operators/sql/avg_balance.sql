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
)
select report_month, cast(count(*) as bigint) as loan_months,
       cast(sum(ending_balance) as double) / count(*) as avg_balance
from pay group by all
