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
select loan_id, cast(months_on_book as integer) as months_on_book, report_month,
       cast(strftime(report_month, '%Y%m%d') as integer) as report_date_key,
       borrower_id, product_type, score_band,
       beginning_balance as beginning_balance_amount, draw_amount,
       scheduled_payment as scheduled_payment_amount, actual_payment as actual_payment_amount,
       principal_paid as principal_paid_amount, interest_paid as interest_paid_amount,
       interest_charged as interest_charged_amount, ending_balance as ending_balance_amount,
       principal_writeoff as principal_writeoff_amount, recovery_amount, utilization_rate,
       delinquency_bucket, loan_status, is_prepayment,
       actual_payment >= scheduled_payment as is_paid_in_full,
       actual_payment = 0 as is_missed_payment
from pay
